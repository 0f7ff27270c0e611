"""Trailing 30-day totals per product, and per product and store, computed in linear time with skew handling.

A row's window covers the preceding 0 to 30 days, inclusive, with timestamps truncated to
whole seconds. Rows with a null timestamp share a separate window.

Spark recomputes a sliding frame for every row, which is quadratic for a high-volume product. An expanding
frame is updated incrementally, so each count is computed as the difference of two cumulative sums.
In floating point, one huge amount would cost that difference its precision in all later windows. Amounts are
instead split into 30-day periods and totalled as a suffix of the previous period plus a prefix of the current one.

A hot product (too large for one task) is split into time slots. A window then consists of part
of the row's own slot, part of the slot exactly 30 days earlier, and the full slots in between:

    slots    |   A   |   B   |   C   |   A   |   B   |   C   |
    window        [-----------------------]

Slots 30 days apart form a shard (A, B or C, keyed by `_lane`) and go to the same task, which thus has both
ends of the window. The interior slots are pre-aggregated and added to the shard as one extra row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tillwatch.operators.skew import MIN_HOT_ROWS, hot_key_filters, lookup_join
from tillwatch.sizing import estimate_task_count
from tillwatch.sources.scratch import materialize

WINDOW_SECONDS = 30 * SECONDS_PER_DAY

# Slot lengths in seconds, each a divisor of the previous one. A shard that is still hot is split using the next length.
_SLOT_SECONDS = (SECONDS_PER_DAY, SECONDS_PER_HOUR, 60, 1)

_STORE_SECOND_KEYS = ["product_id", "store_location", "_second"]

_PERIOD_COLUMNS = {
    "_offset": f"pmod(_second, {WINDOW_SECONDS})",
    "_stretch": f"floor(_second / {WINDOW_SECONDS})",
    "_pair_0": f"floor(_second / {2 * WINDOW_SECONDS})",
    "_pair_1": f"floor((_second + {WINDOW_SECONDS}) / {2 * WINDOW_SECONDS})",
}


@dataclass(frozen=True)
class _Measures:
    per_product: tuple[str, ...]
    per_store: tuple[str, ...]

    @property
    def all(self) -> tuple[str, ...]:
        return self.per_product + self.per_store


def with_trailing_totals(
    rows: DataFrame,
    per_product: Mapping[str, Column],
    per_store: Mapping[str, Column],
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Add a column with the trailing 30-day total of each named measure. Measures must be non-null.

    `per_product` measures are summed by product across all stores. `per_store` measures are summed by
    product and store, and must be integers. The rows are shuffled once, with a partition count based on
    the input size.
    """
    measures = _Measures(tuple(per_product), tuple(per_store))
    added_columns = {"_second": F.unix_seconds("timestamp"), **per_product, **per_store}
    measures_df = rows.withColumns(added_columns)
    # Drop derived columns before the shuffle and recompute them afterwards to reduce shuffle size.
    derived_columns = {
        name: value for name, value in added_columns.items() if name not in rows.columns
    }
    shard_keys = [
        f"product_id, pmod(_second, {WINDOW_SECONDS}) DIV {length}"
        for length in _SLOT_SECONDS
    ]
    num_partitions = estimate_task_count(rows)
    hot_filters = hot_key_filters(
        measures_df, ["product_id", *shard_keys], min_hot_rows, num_partitions
    )
    if not hot_filters:
        partitioned_df = _repartition_by_keys(
            measures_df.drop(*derived_columns), ["product_id"], num_partitions
        ).withColumns(derived_columns)
        return _window_totals(partitioned_df, ["product_id"], measures).drop("_second")

    # Null for a product that is not hot, otherwise the first length at which the row's shard is small enough.
    slot_length = F.lit(None).cast("int")
    for is_hot, length in reversed(list(zip(hot_filters, _SLOT_SECONDS))):
        slot_length = F.when(is_hot, F.coalesce(slot_length, F.lit(length)))
    slotted_df = measures_df.withColumn(
        "_slot", F.col("_second") - F.pmod("_second", slot_length)
    )
    slot_sums = _slot_sums(slotted_df.filter(hot_filters[0]), measures)
    if len(hot_filters) <= len(_SLOT_SECONDS):
        totals = _sharded_window_totals(
            slotted_df, slot_sums, measures, derived_columns, num_partitions
        )
    else:
        totals = _hot_second_totals(
            slotted_df,
            reduce(and_, hot_filters),
            materialize(slot_sums),
            measures,
            derived_columns,
            num_partitions,
        )
    return totals.drop("_second", "_slot")


def _cumulative_total_sql(measure: str, keys: Sequence[str], lag_seconds: int) -> str:
    """Build SQL that sums the measure over rows at least `lag_seconds` older than the current row."""
    frame = f"ORDER BY _second RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_seconds} PRECEDING"
    return f"coalesce(sum({measure}) OVER (PARTITION BY {', '.join(keys)} {frame}), 0)"


def _window_total_sql(measure: str, keys: Sequence[str], margin: int) -> str:
    """Build subtraction-free SQL for a timestamped row's window total, excluding `margin` seconds at each end.

    Sorting two adjacent periods together by descending offset puts the relevant suffix of the earlier period before
    each row of the later one. Even and odd periods need different pairings.
    """

    def running_sum_sql(value: str, partition_column: str, direction: str) -> str:
        frame = f"ORDER BY _offset {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND {margin} PRECEDING"
        return f"coalesce(sum({value}) OVER (PARTITION BY {', '.join(keys)}, {partition_column} {frame}), 0)"

    even_suffix, odd_suffix = (
        running_sum_sql(f"if(_stretch & 1 = {i}, {measure}, 0)", f"_pair_{i}", "DESC")
        for i in (0, 1)
    )
    return f"{running_sum_sql(measure, '_stretch', 'ASC')} + if(_stretch & 1 = 1, {even_suffix}, {odd_suffix})"


def _with_periods(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in _PERIOD_COLUMNS.items())
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by the keys so that all window functions share one shuffle instead of each triggering its own."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def _window_totals(
    rows: DataFrame, keys: Sequence[str], measures: _Measures
) -> DataFrame:
    totals = {}
    for name in measures.all:
        partition_keys = (
            keys if name in measures.per_product else [*keys, "store_location"]
        )
        # Rows with a null timestamp sort first and are peers in every frame, so they cancel out for timestamped
        # rows. Nothing is subtracted for the null rows themselves, which preserves their own total.
        cumulative = _cumulative_total_sql(name, partition_keys, 0)
        expired = _cumulative_total_sql(name, partition_keys, WINDOW_SECONDS + 1)
        difference = f"{cumulative} - if(_second IS NULL, 0, {expired})"
        totals[name] = F.expr(
            _window_total_sql(name, partition_keys, 0)
            if name in measures.per_product
            else difference
        )
    return _with_periods(rows).withColumns(totals).drop(*_PERIOD_COLUMNS)


def _slot_sums(rows: DataFrame, measures: _Measures) -> DataFrame:
    """Sum the measures by slot, with one row per store and a product-level row flagged by `_is_product`."""
    product_keys = ["product_id", "_slot"]
    store_keys = ["product_id", "_slot", "store_location"]
    return rows.groupingSets([product_keys, store_keys], *store_keys).agg(
        (F.grouping("store_location") == 1).alias("_is_product"),
        *[F.sum(name).alias(name) for name in measures.all],
    )


def _interior_slot_totals(slot_sums: DataFrame, measures: _Measures) -> DataFrame:
    """For each slot, sum the slots fully contained in its rows' windows.

    The totals are timestamped one second before the slot, so they fall in all of its windows and in no window of
    the shard's next slot.
    """
    keys = ["product_id", "store_location", "_is_product"]
    interior_exprs = [
        f"if(_is_product, {_window_total_sql(name, keys, 1)}, 0) AS {name}"
        for name in measures.per_product
    ]
    for name in measures.per_store:
        interior_total = f"{_cumulative_total_sql(name, keys, 1)} - {_cumulative_total_sql(name, keys, WINDOW_SECONDS)}"
        interior_exprs.append(f"if(_is_product, 0, {interior_total}) AS {name}")
    timestamped_df = slot_sums.filter(F.col("_slot").isNotNull()).withColumn(
        "_second", F.col("_slot") - 1
    )
    return _with_periods(timestamped_df).selectExpr(
        *_STORE_SECOND_KEYS, "_slot", *interior_exprs
    )


def _sharded_window_totals(
    rows: DataFrame,
    slot_sums: DataFrame,
    measures: _Measures,
    derived_columns: Mapping[str, Column],
    num_partitions: int | None,
) -> DataFrame:
    """Compute window totals per shard. A product without slots is a single shard."""
    keys = ["product_id", "_lane"]
    pruned_df = rows.drop(*derived_columns).withColumn("_is_row", F.lit(True))
    combined_df = pruned_df.unionByName(
        _interior_slot_totals(slot_sums, measures), allowMissingColumns=True
    )
    sharded_df = _repartition_by_keys(
        combined_df.withColumn("_lane", F.pmod("_slot", F.lit(WINDOW_SECONDS))),
        keys,
        num_partitions,
    )
    restored_columns = {
        name: F.when(F.col("_is_row"), value).otherwise(F.col(name))
        for name, value in derived_columns.items()
    }
    return (
        _window_totals(sharded_df.withColumns(restored_columns), keys, measures)
        .filter("_is_row")
        .drop("_is_row", "_lane")
    )


def _hot_second_totals(
    rows: DataFrame,
    is_hot_second: Column,
    slot_sums: DataFrame,
    measures: _Measures,
    derived_columns: Mapping[str, Column],
    num_partitions: int | None,
) -> DataFrame:
    """Compute window totals when even a single second is hot, e.g. due to many duplicates or null timestamps.

    A product's rows with the same second and store all have the same totals, so only their pre-aggregated
    sum is sent to the shard, and the result is joined back to the rows.
    """
    hot_aggregates = (
        slot_sums.filter(~F.col("_is_product"))
        .withColumn("_second", F.col("_slot"))
        .filter(is_hot_second)
    )
    hot_totals = materialize(
        _sharded_window_totals(
            hot_aggregates, slot_sums, measures, {}, num_partitions
        ).select(*_STORE_SECOND_KEYS, *measures.all)
    )
    hot_df = lookup_join(
        rows.filter(is_hot_second).drop(*measures.all), hot_totals, _STORE_SECOND_KEYS
    )
    return _sharded_window_totals(
        rows.filter(~is_hot_second),
        slot_sums,
        measures,
        derived_columns,
        num_partitions,
    ).unionByName(hot_df)
