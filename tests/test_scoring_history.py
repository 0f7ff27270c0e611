"""Test that the online learning job's history is built with one shuffle and queried without reshuffling."""

from tests.support import at, make_df, make_transaction, collect_sorted_tuples
from tillwatch.operators.features import slot_sums
from tillwatch.sources.id_lookup import ID_BLOOM_FILTER_OPTIONS, filter_by_ids


def test_shuffles_once_before_exploding_into_day_hour_and_second_buckets(spark, capsys):
    sums_df = slot_sums(
        make_df(
            spark,
            [
                make_transaction(timestamp=at(minutes=minutes))
                for minutes in (0, 0, 1, 60)
            ],
        )
    )
    sums_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )
    assert collect_sorted_tuples(sums_df, "seconds", "_sales") == [
        (1, 1),
        (1, 1),
        (1, 2),
        (3600, 1),
        (3600, 3),
        (86_400, 4),
    ]


def test_id_lookup_on_unsorted_table_with_bloom_filters_returns_all_matches(
    spark, warehouse
):
    table_df = warehouse.replace(
        "twice",
        spark.range(8000).selectExpr("string(id % 4000) transaction_id"),
        **ID_BLOOM_FILTER_OPTIONS,
    )
    for count in 3, 500, 2000:
        ids_df = spark.range(count).selectExpr("string(id) AS transaction_id")
        assert collect_sorted_tuples(
            filter_by_ids(table_df, ids_df)
        ) == collect_sorted_tuples(ids_df.union(ids_df))
