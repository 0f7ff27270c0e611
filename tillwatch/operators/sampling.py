"""Random sampling and shuffling for DataFrames of any size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ranking import with_position

SEED = 42

_COPIES_PER_TASK = 100_000


def exact_sample(
    df: DataFrame, size: int, seed: int = SEED, row_count: int | None = None
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer.

    Rows are selected by a hash of their values, so the sample is independent of row order and partitioning.
    Unless `row_count` is given, `df` is scanned twice and should be materialized.
    """
    hashed = _with_copy_number(df).withColumn(
        "_lot", F.xxhash64(F.lit(seed), *df.columns, "_copy") / 2.0**64 + 0.5
    )
    # Prefilter within each partition so that a single task doesn't have to merge the top `size` rows of every
    # partition. With a margin of twelve standard deviations, the probability of keeping too few rows is below 1e-30.
    oversample_fraction = (size + 12 * math.sqrt(size) + 144) / (
        row_count or df.count() or 1
    )
    return (
        hashed.filter(F.col("_lot") <= oversample_fraction)
        .orderBy("_lot", *df.columns)
        .limit(size)
        .select(df.columns)
    )


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Number duplicate rows in `_copy`. Heavily duplicated rows are numbered in blocks across multiple tasks."""
    copy_count = F.col("_copies")
    block_start = F.col("_first")
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    single_block = counts.filter(copy_count <= _COPIES_PER_TASK).withColumn(
        "_first", F.lit(1)
    )
    multi_block = (
        counts.filter(copy_count > _COPIES_PER_TASK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    copy_numbers = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_TASK - 1, copy_count)
    )
    return single_block.unionByName(multi_block).select(
        *df.columns, F.explode(copy_numbers).alias("_copy")
    )


def shuffle_rows(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the rows in uniformly random order, with a 1-based `position` column."""
    return with_position(
        df.withColumn("_lot", F.rand(seed)), "position", ["_lot"]
    ).select("position", *df.columns)
