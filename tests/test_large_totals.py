"""Tests that high-cardinality aggregates and running totals scale to more tasks without changing results."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_tuples
from tillwatch import sizing
from tillwatch.operators import drift, evaluation
from tillwatch.operators.ranking import with_running_total


def assert_same_in_small_tasks(monkeypatch, module, compute) -> None:
    def record_partition_sizes(*args):
        totals_df = with_running_total(*args)
        max_total = F.max(args[1])
        partition_sizes.extend(
            size
            for _, size, _ in collect_sorted_tuples(
                totals_df.groupBy(F.spark_partition_id()).agg(F.count("*"), max_total)
            )
        )
        return totals_df

    partition_sizes = []
    expected = compute().toArrow()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(module, "with_running_total", record_partition_sizes)
    assert_same_rows(compute(), expected)
    assert len(partition_sizes) >= 15 and max(partition_sizes) < 1500


def test_input_drift_with_high_cardinality_values(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id", "string(id % 3) AS kind", "nullif(sqrt(id % 15000), 7) AS amount"
    )
    is_new = F.col("id") > 14_000
    assert_same_in_small_tasks(
        monkeypatch, drift, lambda: drift.input_drift(df, is_new, ["kind"], ["amount"])
    )


def test_classifier_metrics_with_high_cardinality_probabilities(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id % 15000 / 15000 AS fraud_prob", "int(id % 7 = 0) AS fraud_flag"
    )
    assert_same_in_small_tasks(
        monkeypatch, evaluation, lambda: evaluation.classifier_metrics(df)
    )
