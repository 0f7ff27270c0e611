"""Point lookups by transaction ID that avoid a full table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import has_id
from tillwatch.operators.skew import lookup_join, bloom_prefilter

# Above this many IDs, the matches span so much of the table that predicate pushdown no longer helps.
_MAX_PUSHDOWN_IDS = 1_000

# Write options for tables too wide to be worth sorting by ID. A Bloom filter lets lookups skip row groups instead.
ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#transaction_id": "true",
    "parquet.bloom.filter.fpp#transaction_id": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def sort_by_id(df: DataFrame) -> DataFrame:
    """Drop rows without an ID and sort by ID, so that Parquet file and page statistics enable data skipping."""
    # The secondary sort key lets a skewed ID span multiple range partitions.
    return df.filter(has_id()).orderBy("transaction_id", F.xxhash64(*df.columns))


def filter_by_ids(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose transaction ID is in `lookup_df`, skipping the scan if there are no IDs.

    `df` should come from a table written with `sort_by_id` or `ID_BLOOM_FILTER_OPTIONS`.
    """
    ids_df = lookup_df.filter(has_id()).select("transaction_id").distinct()
    pushdown_ids = [
        transaction_id for (transaction_id,) in ids_df.take(_MAX_PUSHDOWN_IDS + 1)
    ]
    if len(pushdown_ids) > _MAX_PUSHDOWN_IDS:
        return lookup_join(
            bloom_prefilter(df, lookup_df.filter(has_id()), ["transaction_id"]),
            ids_df,
            ["transaction_id"],
            "left_semi",
        )
    return (
        df.filter(F.col("transaction_id").isin(pushdown_ids))
        if pushdown_ids
        else df.limit(0)
    )
