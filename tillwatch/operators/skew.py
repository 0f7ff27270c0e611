"""Utilities for detecting hot keys and handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 40_000

# Expected row count of the smallest hot key in the sample used to estimate key frequencies.
_SAMPLED_ROWS_PER_HOT_KEY = 400

# The Bloom filter has at most 2^20 64-bit words. With ten million keys, the false positive rate is about 1 in 16.
_WORD_NUMBER_BITS = 20


def hot_key_filters(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    num_tasks: int | None = None,
) -> list[Column]:
    """Return a predicate per key that matches the rows with hot values of that key.

    Each key is a comma-separated list of SQL expressions, and keys are ordered from coarsest to finest. The result
    stops before the first key with no hot values. A value is hot if it has roughly `min_rows` rows or more and exceeds
    half an average shuffle partition, or a quarter of the average task's rows given `num_tasks`, whichever is smaller.
    Like Spark's range partitioning, this relies on sampling: use it to distribute rows, never to decide which to keep.
    """
    max_hot_keys = max(
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        4 * (num_tasks or 0),
    )
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / min_rows, 1.0)
    hash_exprs = [f"xxhash64({key})" for key in keys]
    # Level 0 is a constant key, so its count is the total sample size.
    top_keys = (
        df.sample(fraction, seed=0)
        .selectExpr(f"posexplode(array(0, {', '.join(hash_exprs)})) AS (level, hash)")
        .groupBy("level", "hash")
        .count()
        .filter(f"count >= {min_rows * fraction}")
        .orderBy(F.desc("count"))
        .limit(1 + max_hot_keys * len(keys))
        .collect()
    )
    filters = []
    for level, key_hash in enumerate(hash_exprs, 1):
        hot_hashes = [
            str(row.hash)
            for row in top_keys
            if row.level == level and row["count"] > top_keys[0]["count"] / max_hot_keys
        ]
        if not hot_hashes:
            break
        filters.append(F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})"))
    return filters


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in `build_df`, plus a few false positives, to reduce the shuffle of an exact join.

    The keys are broadcast as a Bloom filter of bounded size.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, {64 - _WORD_NUMBER_BITS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    cast_keys = build_df.select(
        *[F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys]
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        [word_index == F.col("_word"), mask.bitwiseAND(F.col("_bits")) == mask],
        "left_semi",
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution splits the
    hot keys of `df` across tasks. That skew optimization requires both sides to come directly from a shuffle,
    which null-safe keys ensure and a plain join to an aggregate on the same key would not.

    If `keys` is empty, the lookup table's single row is attached to every row.
    """
    if not keys:
        joined = df.withColumn(
            "_only_row", lookup_df.select(F.struct(*lookup_df.columns)).scalar()
        )
        return joined.select(*df.columns, "_only_row.*")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
