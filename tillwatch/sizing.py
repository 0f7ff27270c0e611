"""Partition sizing helpers that keep task size bounded as the input grows.

Adaptive query execution coalesces small shuffle partitions but never splits them for a window or an aggregation.
With a fixed partition count, each task would grow with the input until it spills.
"""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.scratch import materialize

ROWS_PER_TASK = 250_000

# Compressed size. The rows can take up to 10x as much memory when sorted or grouped.
_BYTES_PER_TASK = 32 * 2**20

_MAX_BROADCAST_ROWS = 1_000_000


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count from the row count. Return None if one task is enough, leaving the choice to Spark."""
    num_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    return (
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else None
    )


def _parse_byte_size(value: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", value.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def small_tasks(
    spark: SparkSession, shuffle_tasks: int | None = None
) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes and set a minimum shuffle partition count. Results are unchanged."""
    bounds = {
        "spark.sql.files.maxPartitionBytes": (min, _BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": (min, _BYTES_PER_TASK),
        "spark.sql.shuffle.partitions": (max, shuffle_tasks or 1),
    }
    # Restore only the settings this context changed, so contexts in different threads can exit in any order.
    original_settings = {}
    try:
        for key, (pick_stricter, bound) in bounds.items():
            original_value = spark.conf.get(key)
            if pick_stricter(
                _parse_byte_size(original_value), bound
            ) != _parse_byte_size(original_value):
                original_settings[key] = original_value
                spark.conf.set(key, bound)
        yield
    finally:
        for key, original_value in original_settings.items():
            spark.conf.set(key, original_value)


def materialize_groups(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a high-cardinality aggregation (up to one group per row). Pass only the columns it needs."""
    materialized_df = materialize(df)
    with small_tasks(df.sparkSession, estimate_task_count(materialized_df)):
        return materialize(aggregate(materialized_df))


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table. Tables of up to a million rows are broadcast to avoid shuffling the wide side."""
    lookup_df = materialize(df)
    return (
        lookup_df.hint("broadcast")
        if lookup_df.count() <= _MAX_BROADCAST_ROWS
        else lookup_df
    )
