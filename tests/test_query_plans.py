"""Tests for the physical plan properties that determine how a query scales."""

import re

import pytest

from tillwatch.operators.skew import lookup_join
from tillwatch.plans import alerts, defects, risk, scoring


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def test_features_and_scores_use_one_shuffle_and_no_join_or_python_udf(
    spark, data_dir, explain
):
    plan = explain(scoring.hybrid_rows_with_probability(spark, data_dir), "simple")
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python", plan)


def test_store_risk_prunes_unused_columns(spark, data_dir, explain):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", explain(risk.store_risk(spark, data_dir))
    )
    assert "product_name" not in read_schema and "transaction_id" not in read_schema


def test_filters_are_pushed_down_to_scan(spark, data_dir, explain):
    assert "EqualTo(anomaly_type,other)" in explain(
        risk.suspicious_returns_by_product_store(spark, data_dir, "other")
    )
    assert "EqualNullSafe(return_reason,Damaged)" in explain(
        defects.defect_episodes(spark, data_dir)
    )


def test_rankings_apply_limit_before_shuffle(spark, data_dir, explain):
    assert re.search(
        "WindowGroupLimit .* Partial",
        explain(risk.return_fraud_hotspots(spark, data_dir), "simple"),
    )
    assert "TakeOrderedAndProject" in explain(
        defects.defect_spike_ranking(spark, data_dir)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_non_broadcast_lookup_join_splits_skewed_partition(spark, explain, how):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, NULL) AS key"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    ).agg({"id": "sum", "*": "count"})
    joined_df.collect()
    assert "skew=true" in explain(joined_df, "simple")


@pytest.mark.parametrize(
    "plan",
    [alerts.suspicious_transactions, alerts.explain_alerts, scoring.assign_clusters],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, explain, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(plan(session, data_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000
