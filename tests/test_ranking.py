import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts, collect_sorted_tuples
from tillwatch.operators.ranking import (
    exact_quantile,
    with_descending_rank,
    with_position,
    with_running_total,
)


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    df = spark.range(3000).selectExpr("id", "nullif(int(id % 7 = 0), 0) AS key")
    totals_pdf = (
        with_running_total(df, "total", F.col("id"), ["id"], ["key"])
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    assert (
        totals_pdf["total"].tolist()
        == totals_pdf.groupby("key", dropna=False)["id"].cumsum().tolist()
    )


def test_ties_share_rank_and_leave_gap(spark):
    df = make_df(
        spark, [{"value": value} for value in (0.5, 0.9, 0.5, 0.1)], "value double"
    )
    assert collect_sorted_tuples(with_descending_rank(df, "rank", "value")) == [
        (0.1, 4),
        (0.5, 2),
        (0.5, 2),
        (0.9, 1),
    ]


def test_positions_are_consecutive_and_ordered(spark):
    numbered_rows = collect_dicts(
        with_position(spark.range(5000), "position", [F.desc("id")])
    )
    assert numbered_rows == [
        {"id": 5000 - position, "position": position} for position in range(1, 5001)
    ]


@pytest.mark.parametrize("level", [0.0, 0.5, 0.977, 1.0])
def test_quantiles_are_exact_in_groups_of_any_size(spark, level):
    df = spark.range(120_000, numPartitions=5).selectExpr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 3 THEN 'two' WHEN id < 10004 THEN 'just large' "
        "WHEN id < 50000 THEN 'ties' END AS key",
        "CASE WHEN key = 'ties' THEN id % 4 WHEN key IS NOT NULL OR id % 9 > 0 THEN exp(sin(id) * 9) END AS value",
    )
    values_pdf = df.toArrow().to_pandas().fillna({"key": "null"}).dropna()
    actual = {
        key or "null": value
        for key, value in collect_sorted_tuples(
            exact_quantile(df, "quantile", "value", level, ["key"])
        )
    }
    expected = {
        key: np.quantile(group["value"], level)
        for key, group in values_pdf.groupby("key")
    }
    assert actual == pytest.approx(expected, rel=1e-12)
