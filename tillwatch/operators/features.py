"""Behavioural features shared by the fraud and anomaly models.

`txn_30d` and `returns_30d` count sales and returns per product and store over a trailing 30-day window.
`avg_price_30d` is the product's mean transaction amount across all stores over the same window.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tillwatch.functions.amounts import to_cents
from tillwatch.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from tillwatch.functions.outcomes import was_returned
from tillwatch.operators.skew import MIN_HOT_ROWS, lookup_join, bloom_prefilter
from tillwatch.operators.trailing import WINDOW_SECONDS, with_trailing_totals
from tillwatch.schemas import FEATURE_TABLE_COLUMNS, build_schema
from tillwatch.sizing import materialize_lookup_table, small_tasks, estimate_task_count
from tillwatch.sources.scratch import materialize

# Amounts are summed in units of this many cents to avoid overflow, even for the largest double.
_UNIT = 2**20

_WINDOW_KEY_SCHEMA = build_schema(
    product_id=LongType(), store_location=StringType(), timestamp=TimestampType()
)
_WINDOW_INPUTS = (*_WINDOW_KEY_SCHEMA.names, "transaction_amount", "return_reason")
_SUMS_SCHEMA = build_schema(
    _cents=DoubleType(), _amounts=LongType(), _sales=LongType(), _returns=LongType()
)

# Sums per product, store and time slot. A slot starts at `timestamp` and lasts `seconds`; its parent starts at `parent`.
SLOT_SUMS_SCHEMA = build_schema(
    _WINDOW_KEY_SCHEMA, _SUMS_SCHEMA, seconds=IntegerType(), parent=LongType()
)

# Maps each slot length to the length of its parent slot, in seconds.
SLOT_PARENTS = {
    SECONDS_PER_DAY: WINDOW_SECONDS,
    SECONDS_PER_HOUR: SECONDS_PER_DAY,
    1: SECONDS_PER_HOUR,
}


def _product_measures() -> dict[str, Column]:
    return {
        "_cents": F.zeroifnull(to_cents(unit=_UNIT)),
        "_amounts": F.expr("int(transaction_amount IS NOT NULL)"),
    }


def _store_measures() -> dict[str, Column]:
    return {"_sales": F.lit(1), "_returns": was_returned().cast("int")}


def _features_from_totals() -> dict[str, Column]:
    return {
        "txn_30d": F.col("_sales"),
        "returns_30d": F.col("_returns"),
        "avg_price_30d": F.expr(f"try_divide(_cents, _amounts * 100 / {_UNIT})"),
    }


def with_features(
    transactions: DataFrame, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Add the three trailing-window features to every row, computed over the entire input."""
    product_measures = _product_measures()
    store_measures = _store_measures()
    totals = with_trailing_totals(
        transactions, product_measures, store_measures, min_hot_rows
    )
    return totals.withColumns(_features_from_totals()).drop(
        *product_measures, *store_measures
    )


def sort_for_compression(transactions: DataFrame) -> DataFrame:
    """Sort within partitions so that similar rows are adjacent and the next shuffle compresses better."""
    return transactions.sortWithinPartitions(
        "product_id", "return_reason", "store_location", "transaction_amount"
    )


def feature_table(transactions: DataFrame) -> DataFrame:
    """Build the feature table. `anomaly_type` is null until populated by audits."""
    features = with_features(transactions).withColumn(
        "anomaly_type", F.lit(None).cast("string")
    )
    return features.select(*FEATURE_TABLE_COLUMNS)


def _start_sql(epoch_seconds: str, slot_length: int | str) -> str:
    return f"{epoch_seconds} - pmod({epoch_seconds}, {slot_length})"


def slot_sums(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate the window measures into day, hour and second slots, following `SLOT_SUMS_SCHEMA`.

    All three granularities share a single shuffle, and each output partition covers only a few days.
    """
    with_day = transactions.select(*_WINDOW_INPUTS, utc_day("timestamp").alias("_day"))
    by_day = with_day.repartitionByRange(
        estimate_task_count(with_day) or 1, "_day", "product_id", "store_location"
    )
    measures = by_day.withColumns(_product_measures() | _store_measures())
    granularities_sql = ", ".join(
        f"({length}, {parent_length})" for length, parent_length in SLOT_PARENTS.items()
    )
    return (
        measures.selectExpr(
            "*", f"inline(array({granularities_sql})) AS (seconds, _parent_seconds)"
        )
        .withColumn(
            "parent", F.expr(_start_sql("unix_seconds(timestamp)", "_parent_seconds"))
        )
        .withColumn(
            "timestamp",
            F.timestamp_seconds(
                F.expr(_start_sql("unix_seconds(timestamp)", "seconds"))
            ),
        )
        .groupBy("_day", *_WINDOW_KEY_SCHEMA.names, "seconds", "parent")
        .agg(*[F.sum(name).alias(name) for name in _SUMS_SCHEMA.names])
        .drop("_day")
    )


def find_boundary_slots(new_rows: DataFrame) -> DataFrame:
    """Return the 30-day, day and hour slots (product_id, _length, _start) in which a new row's window starts or ends."""
    return (
        new_rows.selectExpr("product_id", "unix_seconds(timestamp) AS _second")
        .selectExpr(
            "product_id", f"explode(array(_second - {WINDOW_SECONDS}, _second)) AS _end"
        )
        .selectExpr("*", f"explode(array{tuple(SLOT_PARENTS.values())}) AS _length")
        .selectExpr(
            "product_id", "_length", f"{_start_sql('_end', '_length')} AS _start"
        )
        .distinct()
    )


def with_features_from_history(
    new_rows: DataFrame, history_sums: DataFrame
) -> DataFrame:
    """Add features from historical `slot_sums`, treating each new row as the only one appended to the history.

    A slot that contains no window boundary is entirely inside or outside each window, so it is treated as a single row.
    Only boundary slots are expanded into their child slots.
    """
    boundaries = find_boundary_slots(new_rows)
    join_keys = ["product_id", "_length", "_start"]
    parent_length = F.expr(f"map{tuple(chain(*SLOT_PARENTS.items()))}[seconds]")
    by_parent = history_sums.withColumns(
        {"_length": parent_length, "_start": F.col("parent")}
    )
    children = lookup_join(
        bloom_prefilter(by_parent, boundaries, join_keys),
        boundaries,
        join_keys,
        "left_semi",
    )
    child_keys = {"_length": F.col("seconds"), "_start": F.unix_seconds("timestamp")}
    leaf_slots = lookup_join(
        children.withColumns(child_keys), boundaries, join_keys, "left_anti"
    ).select(*_WINDOW_KEY_SCHEMA.names, *_SUMS_SCHEMA.names)
    with small_tasks(new_rows.sparkSession, estimate_task_count(new_rows)):
        leaf_slots = materialize(leaf_slots)
    combined = new_rows.withColumn("_is_new", F.lit(True)).unionByName(
        leaf_slots, allowMissingColumns=True
    )

    product_measures = _product_measures()
    store_measures = _store_measures()
    history_measures = [
        {name: F.zeroifnull(name) for name in measures}
        for measures in (product_measures, store_measures)
    ]
    totals = with_trailing_totals(combined, *history_measures).filter("_is_new")
    inclusive_totals = totals.withColumns(
        {
            name: F.col(name) + value
            for name, value in (product_measures | store_measures).items()
        }
    )
    return inclusive_totals.withColumns(_features_from_totals()).drop(
        "_is_new", *_SUMS_SCHEMA.names
    )


class AffectedRanges:
    """Identifies rows whose trailing window contains a change. `changes` only needs product_id and timestamp.

    Changes within the same 30-day bucket affect a contiguous time range, so only the earliest and latest timestamps
    are stored. The resulting lookup table has one small row per product.
    """

    def __init__(self, changes: DataFrame):
        epoch_seconds = F.unix_seconds("timestamp")
        spans = changes.groupBy(
            "product_id", F.floor(epoch_seconds / WINDOW_SECONDS)
        ).agg(
            F.min(epoch_seconds).alias("earliest"), F.max(epoch_seconds).alias("latest")
        )
        product_spans = F.collect_list(F.struct("earliest", "latest")).alias("_spans")
        self._spans = materialize_lookup_table(
            spans.groupBy("product_id").agg(product_spans)
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Flag affected rows with `_is_reached`, and rows that may fall in an affected row's window with `_is_near`."""

        def in_affected_range(lookback: int) -> Column:
            range_sql = f"unix_seconds(timestamp) BETWEEN span.earliest - {lookback} AND span.latest + {WINDOW_SECONDS}"
            return F.expr(
                f"exists(_spans, span -> ({range_sql}) OR timestamp IS NULL AND span.latest IS NULL) IS TRUE"
            )

        flags = {
            "_is_reached": in_affected_range(0),
            "_is_near": in_affected_range(WINDOW_SECONDS),
        }
        return (
            lookup_join(df, self._spans, ["product_id"])
            .withColumns(flags)
            .drop("_spans")
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return self.mark(df).filter("_is_reached").select(df.columns)

    def outside(self, df: DataFrame) -> DataFrame:
        return self.mark(df).filter("NOT _is_reached").select(df.columns)


def update_features(
    existing: DataFrame, added: DataFrame, affected_ranges: AffectedRanges
) -> DataFrame:
    """Return the added rows and the existing rows whose window contains a change, with recomputed features.

    `existing` must include at least all stored rows within 30 days of a change.
    """
    # Null out the remaining columns of rows that are only needed as input to other rows' windows.
    masked_cols = {
        name: F.when(F.col("_is_reached"), F.col(name))
        for name in existing.columns
        if name not in _WINDOW_INPUTS
    }
    window_rows = (
        affected_ranges.mark(existing).filter("_is_near").withColumns(masked_cols)
    )
    combined = window_rows.unionByName(
        added.withColumn("_is_reached", F.lit(True)), allowMissingColumns=True
    )
    return (
        with_features(sort_for_compression(combined))
        .filter("_is_reached")
        .select(existing.columns)
    )
