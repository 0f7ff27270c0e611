import os
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import collect_sorted_tuples
from tillwatch.schemas import build_schema
from tillwatch.sources.partitioned import BatchLog, UpdatableTable
from tillwatch.sources.scratch import materialize, scratch_scope, get_shared_scratch_dir
from tillwatch.sources.small_tables import collect_at_most

ID_SCHEMA = build_schema(id=LongType())


def make_partitioned_table(warehouse, partition_col="tens"):
    partitioning = {partition_col: F.floor(F.col("id") / 10).cast("int")}
    return UpdatableTable(
        warehouse,
        "numbers",
        ID_SCHEMA,
        partitioning,
        initial=lambda: warehouse.spark.range(-10, 20, 5),
    )


def collect_ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_tuples(df, "id")]


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    assert warehouse.create_namespace() and not warehouse.create_namespace()
    warehouse.replace("numbers", spark.range(5).withColumn("dropped", F.lit(1)))
    warehouse.replace("numbers", spark.range(2))
    assert collect_sorted_tuples(spark.table(warehouse.qualified("numbers"))) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("name", ["", "../elsewhere", "a.b", "x; drop table y"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.replace(name, spark.range(1))


def test_failed_write_does_not_create_table(spark, warehouse):
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            "numbers", spark.range(5).filter("assert_true(id < 4) IS NULL")
        )
    assert not warehouse.exists("numbers")


def test_discovers_existing_tables_missing_from_catalog(spark, warehouse):
    warehouse.append_new("plain", spark.range(2), "id")
    make_partitioned_table(warehouse)
    reopened = replace(warehouse, namespace=f"{warehouse.namespace}_again")
    assert collect_ids(
        reopened.append_new("plain", spark.range(3).union(spark.range(3)), "id")
    ) == [0, 1, 2]
    assert (
        collect_ids(reopened.read("numbers"))
        == collect_ids(make_partitioned_table(reopened).read())
        == [-10, -5, 0, 5, 10, 15]
    )


def test_relative_location_resolves_to_same_path_for_catalog_and_filesystem(
    spark, warehouse, tmp_path
):
    relative_warehouse = replace(
        warehouse, location=os.path.relpath(tmp_path / "two words")
    )
    assert collect_ids(
        relative_warehouse.replace(
            "plain", make_partitioned_table(relative_warehouse).read()
        )
    ) == [-10, -5, 0, 5, 10, 15]
    assert list((tmp_path / "two words" / "plain").glob("*.parquet"))


def test_batch_append_is_idempotent(spark, warehouse):
    log = BatchLog(warehouse, "log", ID_SCHEMA)
    assert log.read().isEmpty() and log.last_batch_id() is None
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(batch_id + 1))
    assert (collect_ids(log.read()), collect_ids(log.read(1)), log.last_batch_id()) == (
        [0, 0, 1],
        [0, 1],
        1,
    )


def test_merge_is_idempotent_and_preserves_unaffected_partitions(spark, warehouse):
    table = make_partitioned_table(warehouse)
    unaffected_files = set(Path(warehouse.path("numbers")).glob("tens=-1/*"))
    for _ in range(2):
        table.merge("first", spark.range(7, 30, 20), lambda df: df)
    assert collect_ids(table.read()) == [-10, -5, 0, 5, 7, 10, 15, 27]
    assert set(Path(warehouse.path("numbers")).glob("tens=-1/*")) == unaffected_files


def test_update_can_empty_partition(spark, warehouse):
    table = make_partitioned_table(warehouse)
    table.update("clear", lambda: (["tens=0", "tens=1", "tens=7"], spark.range(12, 13)))
    assert collect_ids(table.read()) == [-10, -5, 12]


def test_interrupted_overwrite_is_completed_on_reopen(spark, warehouse, monkeypatch):
    def delete_partition_and_fail(partitions):
        shutil.rmtree(f"{warehouse.path('numbers')}/tens=0")
        raise OSError("the machine went away")

    table = make_partitioned_table(warehouse)
    monkeypatch.setattr(table, "_register", delete_partition_and_fail)
    with pytest.raises(OSError):
        table.merge("first", spark.range(1, 12, 10), lambda df: df)

    reopened = make_partitioned_table(warehouse)
    assert collect_ids(reopened.read()) == [-10, -5, 0, 1, 5, 10, 11, 15]
    reopened.merge("first", spark.range(1, 12, 10), lambda df: df)
    assert collect_ids(reopened.read()) == [-10, -5, 0, 1, 5, 10, 11, 15]


def test_opening_table_rejects_mismatched_partitioning(spark, warehouse):
    make_partitioned_table(warehouse)
    warehouse.replace("plain", spark.range(1))
    with pytest.raises(ValueError, match="not partitioned by"):
        make_partitioned_table(warehouse, "dozens")
    with pytest.raises(ValueError, match="not partitioned by"):
        BatchLog(warehouse, "plain", ID_SCHEMA)


def test_scratch_scope_uses_shared_dir_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_shared_scratch_dir(spark) == str(shared_dir)
    unscoped_df = materialize(spark.range(2))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before
    assert collect_ids(unscoped_df) == [0, 1]


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
