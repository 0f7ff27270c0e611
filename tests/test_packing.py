"""Tests that rows are packed into blocks for the shuffle and unpacked unchanged."""

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_data_dir,
    make_message,
    run_sql,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch.jobs.upserts import FeatureTable
from tillwatch.plans import live, scoring
from tillwatch.plans.sql import read_statement
from tillwatch.sources.packing import rebalance_packed


def make_single_day_transactions(count: int) -> list[dict]:
    return [
        make_transaction(
            transaction_id=f"T{i}", product_id=i % 7, timestamp=at(seconds=i / 3)
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("sizes", [(), (1, 150, 151, 152), (3, 12_000)])
def test_rebalance_preserves_rows_and_colocates_each_key(spark, sizes):
    edge_cases = [
        dict.fromkeys(make_transaction()),
        make_transaction(
            transaction_id="",
            product_name="e\u0301\0" * 900,
            transaction_amount=1.7e308,
            product_id=-(2**63),
        ),
        make_transaction(
            timestamp=at(days=-400_000, microseconds=1), transaction_amount=5e-324
        ),
    ]
    sales = [
        edge_cases[i % 3] | {"fraud_flag": key}
        for key, size in enumerate(sizes)
        for i in range(size)
    ]
    df = make_df(spark, sales).coalesce(1)
    rebalanced_df = rebalance_packed(df, ["fraud_flag"], ["product_id"])
    assert rebalanced_df.schema == df.schema and collect_sorted_tuples(
        rebalanced_df
    ) == collect_sorted_tuples(df)
    assert rebalanced_df.select(
        "fraud_flag", F.spark_partition_id()
    ).distinct().count() == len(sizes)


def test_feature_table_shuffles_packed_blocks_instead_of_rows(
    spark, warehouse, monkeypatch
):
    history_df = make_df(spark, make_single_day_transactions(2100))
    shuffle_observation = Observation()
    original_hint = type(history_df).hint

    def hint_with_row_count(df: DataFrame, *args) -> DataFrame:
        return original_hint(
            df.observe(shuffle_observation, F.count("*").alias("rows")), *args
        )

    monkeypatch.setattr(type(history_df), "hint", hint_with_row_count)
    assert FeatureTable(warehouse, "table", history_df).read().count() == 2100
    assert 0 < shuffle_observation.get["rows"] <= 7


@pytest.mark.parametrize("plan", [live.stream_features, scoring.refresh_risk_table])
def test_batch_large_enough_to_pack_matches_reference_sql(
    spark, warehouse, tmp_path, plan
):
    history = make_single_day_transactions(2100)
    feed = [
        make_message(i, at(days=1), **history[i] | {"transaction_amount": i / 4})
        for i in range(100, 2100, 50)
    ]
    data_dir = make_data_dir(
        tmp_path / "data", retail_transactions=history, transaction_feed=feed
    )
    assert_same_rows(
        plan(spark, data_dir, warehouse),
        run_sql(read_statement(plan.__name__), data_dir),
    )
