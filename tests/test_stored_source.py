"""Test the stored transactions table and its derived tables."""

from dataclasses import replace

import pyarrow.parquet as pq

from tests.support import (
    at,
    make_df,
    make_message,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch import schemas
from tillwatch.jobs.upserts import merge_into_transactions
from tillwatch.sources.partitioned import UpdatableTable


def test_merge_drops_replaced_rows_without_sort_merge_join(
    spark, warehouse, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_write = UpdatableTable._write
    monkeypatch.setattr(
        UpdatableTable,
        "_write",
        lambda *args: args[1].explain() or original_write(*args),
    )
    history_df = make_df(
        session,
        [make_transaction(transaction_id=txn_id) for txn_id in ("A", "A", "B", None)],
    )
    feed_df = make_df(
        session,
        [make_message(1, at(), transaction_id="A")],
        schemas.FEED_MESSAGE_SCHEMA,
    )
    merged_df = merge_into_transactions(
        replace(warehouse, spark=session), history_df, feed_df
    )
    assert collect_sorted_tuples(merged_df, "transaction_id", "origin") == [
        ("A", "updated"),
        ("B", "kept"),
        (None, "kept"),
    ]
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_tables_are_written_with_zstd_compression(spark, warehouse, tmp_path):
    warehouse.replace("numbers", spark.range(5, numPartitions=1))
    (parquet_path,) = tmp_path.glob("warehouse/numbers/*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"
