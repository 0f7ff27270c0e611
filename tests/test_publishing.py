"""Tests that staged files are published without a rewrite and that an interrupted publish loses no files."""

from pathlib import Path

import pytest

from tests.test_warehouse import make_partitioned_table, collect_ids
from tillwatch.sources import files

PARTITIONS = ["tens=0", "tens=1"]


def increment_partition_ids(table, spark):
    table.update(
        "first", lambda: (PARTITIONS, spark.range(1, 12, 10), table.read(PARTITIONS))
    )


def test_only_smallest_file_per_partition_is_written_twice(spark, warehouse):
    table = make_partitioned_table(warehouse)
    increment_partition_ids(table, spark)
    assert collect_ids(table.read()) == [-10, -5, 0, 1, 5, 10, 11, 15]
    assert collect_ids(spark.read.parquet(table._staging)) == [1, 11]


@pytest.mark.parametrize("moves", [0, 1])
def test_update_interrupted_between_file_moves_recovers_on_reopen(
    spark, warehouse, monkeypatch, moves
):
    completed_moves, original_move = [], files.move

    def move_until_failure(*args):
        if len(completed_moves) == moves:
            raise OSError("the machine went away")
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(files, "move", move_until_failure)
        increment_partition_ids(make_partitioned_table(warehouse), spark)

    reopened_table = make_partitioned_table(warehouse)
    assert collect_ids(reopened_table.read()) == [-10, -5, 0, 1, 5, 10, 11, 15]
    increment_partition_ids(reopened_table, spark)
    assert collect_ids(reopened_table.read()) == [-10, -5, 0, 1, 5, 10, 11, 15]


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "old", "new":
        Path(tmp_path, name).write_text(name)
    with pytest.raises(OSError, match="could not move"):
        files.move(spark, f"{tmp_path}/new", f"{tmp_path}/old")
    assert Path(tmp_path, "old").read_text() == "old"
