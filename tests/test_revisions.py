"""Tests for finding the rows affected by a batch without shuffling unaffected rows."""

import pytest

from tests.support import at, make_df, make_transaction, collect_sorted_tuples
from tests.test_features import (
    TIME_PATTERNS,
    generate_transactions,
    with_reference_features,
)
from tests.test_warehouse import make_partitioned_table, collect_ids
from tillwatch.operators.features import AffectedRanges
from tillwatch.operators.skew import bloom_prefilter


@pytest.mark.parametrize(
    "pattern", ["spread out", "around 1970", "piled on single seconds"]
)
def test_affected_ranges_select_exactly_rows_with_change_in_window(spark, pattern):
    def has_change_in_window(row: dict) -> bool:
        return with_reference_features(row, changes)["avg_price_30d"] is not None

    stored_rows, changed_rows = (
        generate_transactions(count, seed, TIME_PATTERNS[pattern])
        for count, seed in ((400, 1), (9, 2))
    )
    changes = [
        make_transaction(product_id=row["product_id"], timestamp=row["timestamp"])
        for row in changed_rows
    ]
    changes.append(make_transaction(product_id=3, timestamp=at(seconds=0.9)))
    affected_ranges = AffectedRanges(make_df(spark, changes))
    stored_df = make_df(spark, stored_rows)
    for result_df, is_affected in (affected_ranges.inside(stored_df), True), (
        affected_ranges.outside(stored_df),
        False,
    ):
        expected = sorted(
            (row["transaction_id"],)
            for row in stored_rows
            if has_change_in_window(row) == is_affected
        )
        assert (
            expected and collect_sorted_tuples(result_df, "transaction_id") == expected
        )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    candidate_keys = {
        key
        for (key,) in collect_sorted_tuples(
            bloom_prefilter(
                df, spark.range(5000).selectExpr("int(nullif(id, 0)) AS key"), ["key"]
            )
        )
    }
    assert candidate_keys >= {None, *range(1, 5000)} and len(candidate_keys) < 5100


def test_updates_retaining_rows_do_not_accumulate_small_files(
    spark, warehouse, tmp_path
):
    table = make_partitioned_table(warehouse)
    partitions = ["tens=0"]
    for batch_id in range(6):
        table.update(
            batch_id, lambda: (partitions, spark.range(1, 2), table.read(partitions))
        )
        assert 1 <= len(list(tmp_path.glob("warehouse/numbers/tens=0/*.parquet"))) <= 3
    assert collect_ids(table.read(partitions)) == [0, *[1] * 6, 5]
