import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch import schemas
from tillwatch.operators.features import with_features
from tillwatch.operators.skew import hot_key_filters
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.history import ScoringHistory

FEATURE_TABLE_SCHEMA = schemas.build_schema(
    schemas.TRANSACTION_SCHEMA, schemas.FEATURES_SCHEMA
)
SECONDS_PER_DAY = 86_400


def with_reference_features(row: dict, transactions: list[dict]) -> dict:
    def is_in_window(other: dict) -> bool:
        if row["timestamp"] is None or other["timestamp"] is None:
            return row["timestamp"] is other["timestamp"]
        return (
            0
            <= row["timestamp"].timestamp() // 1 - other["timestamp"].timestamp() // 1
            <= 30 * SECONDS_PER_DAY
        )

    window_rows = [
        other
        for other in transactions
        if other["product_id"] == row["product_id"] and is_in_window(other)
    ]
    reasons = [
        other["return_reason"]
        for other in window_rows
        if other["store_location"] == row["store_location"]
    ]
    amounts = [
        other["transaction_amount"]
        for other in window_rows
        if other["transaction_amount"] is not None
    ]
    return {
        **row,
        "txn_30d": len(reasons),
        "returns_30d": sum(reason not in (None, "No Return") for reason in reasons),
        "avg_price_30d": fmean(amounts) if amounts else None,
    }


def generate_transactions(count: int, seed: int, sample_offset) -> list[dict]:
    rng = random.Random(seed)
    return [
        make_transaction(
            transaction_id=f"T{i}",
            product_id=rng.choice([1, 1, 1, 1, None, None, 2, 3]),
            store_location=rng.choice(["North", "North", "north", "", None]),
            transaction_amount=rng.choice(
                [None, -0.1, 19.99, rng.randrange(100_000) / 100]
            ),
            return_reason=rng.choice(["No Return", "No Return ", "Damaged", None]),
            timestamp=(
                None if (offset := sample_offset(rng)) is None else at(seconds=offset)
            ),
        )
        for i in range(count)
    ]


def near_window_edges(rng: random.Random) -> float | None:
    return (
        None
        if rng.random() < 0.3
        else 30 * SECONDS_PER_DAY * rng.randrange(4)
        + rng.choice([0, 0, 0, 0, 0.7, 1, -1, 60, 3600])
    )


TIME_PATTERNS = {
    "spread out": lambda rng: rng.uniform(0, 100 * SECONDS_PER_DAY),
    "around 1970": lambda rng: rng.uniform(
        -19_770 * SECONDS_PER_DAY, -19_680 * SECONDS_PER_DAY
    ),
    "within a day": lambda rng: 30 * SECONDS_PER_DAY * rng.randrange(3)
    + rng.randrange(-3600, SECONDS_PER_DAY),
    "within an hour": lambda rng: 30 * SECONDS_PER_DAY * rng.randrange(3)
    + rng.randrange(-60, 3600),
    "within a minute": lambda rng: 15 * SECONDS_PER_DAY * rng.randrange(6)
    + rng.randrange(-5, 60),
    "piled on single seconds": near_window_edges,
}


def test_window_boundaries(spark):
    rows = [
        ("same second, early", "A", at(seconds=0.2), 5.0, "No Return", (2, 1, 5.5)),
        ("same second, late", "A", at(seconds=0.9), 6.0, "Damaged", (2, 1, 5.5)),
        ("30 days on", "A", at(days=30), 7.0, None, (3, 1, 6.0)),
        ("a second more", "A", at(days=30, seconds=1), 8.0, "Damaged", (2, 1, 8.0)),
        ("undated", "A", None, 9.0, "Damaged", (2, 1, 9.0)),
        ("undated too", "A", None, 9.0, "No Return", (2, 1, 9.0)),
        ("no store", None, at(days=30, seconds=1), 9.0, "No Return", (1, 0, 8.0)),
    ]
    columns = (
        "transaction_id",
        "store_location",
        "timestamp",
        "transaction_amount",
        "return_reason",
    )
    features_df = with_features(
        make_df(spark, [make_transaction(**dict(zip(columns, row))) for row in rows])
    )
    assert collect_sorted_tuples(
        features_df, "transaction_id", *schemas.WINDOW_FEATURES
    ) == sorted((row[0], *row[-1]) for row in rows)


@pytest.mark.parametrize("pattern", TIME_PATTERNS)
def test_hot_key_splitting_preserves_features(spark, pattern):
    sales = generate_transactions(400, 1, TIME_PATTERNS[pattern])
    expected = make_arrow_table(
        [with_reference_features(row, sales) for row in sales], FEATURE_TABLE_SCHEMA
    )
    assert_same_rows(with_features(make_df(spark, sales), min_hot_rows=10), expected)


@pytest.mark.parametrize("min_hot_rows", [10, 1_000_000])
def test_outlier_amount_does_not_affect_later_windows(spark, min_hot_rows):
    outliers = [
        make_transaction(transaction_amount=4e15),
        make_transaction(transaction_amount=-1e307, product_id=None, timestamp=None),
    ]
    sales = [*outliers, *generate_transactions(300, 5, TIME_PATTERNS["spread out"])]
    expected = make_arrow_table(
        [with_reference_features(row, sales) for row in sales], FEATURE_TABLE_SCHEMA
    )
    assert_same_rows(with_features(make_df(spark, sales), min_hot_rows), expected)


@pytest.mark.parametrize(("expired", "amount"), [([1e26], 2e9), ([1e308, 1e308], 10.0)])
def test_amounts_of_any_magnitude_expire_after_30_days(spark, expired, amount):
    later_sales = [
        make_transaction(transaction_amount=amount, timestamp=at(days=days, seconds=1))
        for days in (30, 100)
    ]
    features_df = with_features(
        make_df(
            spark,
            [
                make_transaction(transaction_amount=expired_amount)
                for expired_amount in expired
            ]
            + later_sales,
        )
    )
    assert (
        collect_sorted_tuples(
            features_df.filter(F.col("transaction_amount") == amount), "avg_price_30d"
        )
        == [(amount,)] * 2
    )


@pytest.mark.parametrize("second", ["id * 37", "id % 3000", "0", "NULL"])
def test_skewed_product_is_distributed_across_tasks(spark, second):
    row_count = 200_000
    sales_df = spark.range(row_count, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 1, id) AS product_id",
        "string(id % 3) AS store_location",
        "1.5D AS transaction_amount",
        "'Damaged' AS return_reason",
        f"timestamp_seconds(bigint({second})) AS timestamp",
    )
    features_df = with_features(sales_df).withColumn("task", F.spark_partition_id())
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            materialize(features_df).groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < 0.4 * row_count


def test_hot_keys_are_detected_per_level(spark):
    df = spark.range(1000).selectExpr("if(id < 600, NULL, id) AS coarse", "id AS fine")
    (is_hot,) = hot_key_filters(df, ["coarse", "coarse, fine"], min_rows=10)
    assert df.filter(is_hot).count() == 600
    assert hot_key_filters(df, ["coarse"], min_rows=2000) == []


@pytest.mark.parametrize(
    "pattern",
    ["spread out", "around 1970", "within an hour", "piled on single seconds"],
)
def test_incoming_row_features_use_only_history_and_current_row(
    spark, warehouse, pattern
):
    history = generate_transactions(
        300, 2, TIME_PATTERNS[pattern]
    ) + generate_transactions(200, 4, TIME_PATTERNS["spread out"])
    incoming_rows = generate_transactions(
        30,
        3,
        lambda rng: rng.choice(
            [
                None,
                60 * SECONDS_PER_DAY - 1,
                60 * SECONDS_PER_DAY,
                60 * SECONDS_PER_DAY + 1.5,
            ]
        ),
    )
    incoming_rows += generate_transactions(30, 6, TIME_PATTERNS[pattern])
    expected = make_arrow_table(
        [with_reference_features(row, [*history, row]) for row in incoming_rows],
        FEATURE_TABLE_SCHEMA,
    )
    scoring_history = ScoringHistory(warehouse, "job", make_df(spark, history))
    assert_same_rows(
        scoring_history.with_features(make_df(spark, incoming_rows)), expected
    )


def test_high_volume_product_reads_per_second_aggregates_only_at_window_boundaries(
    spark, warehouse
):
    history = [
        make_transaction(timestamp=at(minutes=minute)) for minute in range(40 * 24 * 60)
    ]
    scoring_history = ScoringHistory(warehouse, "job", make_df(spark, history))
    message_df = make_df(spark, [make_transaction(timestamp=at(days=35, minutes=90))])
    assert collect_sorted_tuples(
        scoring_history.sums_for(message_df).groupBy("seconds").count()
    ) == [(1, 2 * 60), (3600, 2 * 24), (SECONDS_PER_DAY, 40)]
    assert collect_sorted_tuples(
        scoring_history.with_features(message_df), "txn_30d"
    ) == [(30 * 24 * 60 + 2,)]


def test_restarted_job_uses_updated_history(spark, warehouse):
    for sale_count in 1, 2:
        scoring_history = ScoringHistory(
            warehouse,
            "job",
            materialize(make_df(spark, [make_transaction()] * sale_count)),
        )
        assert collect_sorted_tuples(
            scoring_history.with_features(make_df(spark, [make_transaction()])),
            "txn_30d",
        ) == [(sale_count + 1,)]
