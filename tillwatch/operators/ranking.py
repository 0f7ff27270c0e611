"""Running totals, ranks and exact quantiles over groups of any size.

Unlike Spark's built-in `rank` and `percentile`, these avoid processing an entire group in a single task.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.scratch import checkpoint, materialize

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Number of IDs that `monotonically_increasing_id` reserves for each partition.
_IDS_PER_PARTITION = 2**33


def with_position(
    rows: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1. The sort order is preserved on write."""
    index_cols = {
        "_range": F.spark_partition_id(),
        "_offset": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    partitioned = checkpoint(rows.orderBy(*order).withColumns(index_cols))
    # Only one count per partition is collected to the driver.
    sizes = dict(partitioned.groupBy("_range").count().collect())
    partition_offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    position = constant_array(partition_offsets, "long")[F.col("_range")] + F.col(
        "_offset"
    )
    return partitioned.select(*rows.columns, position.alias(name))


def with_running_total(
    rows: DataFrame,
    name: str,
    weight: Column,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    `order` should be unique within a group. Rows are range-partitioned into partitions of roughly equal size; each is
    summed independently and offset by the total of the preceding partitions. If `num_partitions` is set, that many
    partitions are used, each in its own task.
    """
    by_range = (
        rows.repartitionByRange(num_partitions, *keys, *order)
        if num_partitions
        else rows.repartitionByRange(*keys, *order)
    )
    partitioned = materialize(
        by_range.withColumns({"_range": F.spark_partition_id(), "_weight": weight})
    )
    # This window processes only one row per range partition for each group.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys, "_range", F.sum("_weight").over(preceding_window).alias("_start")
        )
        .filter(F.col("_start").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if num_partitions:
        # Only a group continuing from the previous partition has an offset, so there are fewer offsets than partitions.
        partitioned = partitioned.repartitionById(num_partitions, "_range")
        offsets = F.broadcast(offsets)
    local_totals = partitioned.withColumn(name, F.sum("_weight").over(running_window))
    return lookup_join(local_totals, offsets, [*keys, "_range"]).select(
        *rows.columns, (F.col(name) + F.coalesce("_start", F.lit(0))).alias(name)
    )


def with_descending_rank(rows: DataFrame, name: str, value_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. `rows` is scanned more than once."""
    counts = with_running_total(
        rows.groupBy(value_col).count(),
        "_at_least",
        F.col("count"),
        [F.desc(value_col)],
    )
    return lookup_join(
        rows,
        counts.select(value_col, (F.col("_at_least") - F.col("count") + 1).alias(name)),
        [value_col],
    )


def exact_quantile(
    rows: DataFrame,
    name: str,
    value_col: str,
    quantile: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each group's quantile, linearly interpolated at position `quantile * (n - 1)` of its sorted non-null values.

    `rows` is scanned twice and never shuffled. Approximate quantiles first give lower and upper bounds;
    all values are then clamped to those bounds, leaving few distinct values to rank.
    """
    values = rows.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("_value")
    )
    margin = 4 / SKETCH_ACCURACY
    bound_quantiles = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    bounds = F.percentile_approx("_value", bound_quantiles, SKETCH_ACCURACY)
    group_bounds = materialize(
        values.groupBy(*keys).agg(F.count("*").alias("_size"), bounds.alias("_bracket"))
    )
    # Don't clamp small groups: the margin is under one row, so the bounds could exclude a value needed for interpolation.
    clamped = F.when(F.col("_size") <= SKETCH_ACCURACY, F.col("_value")).otherwise(
        F.least(F.greatest("_value", F.col("_bracket")[0]), F.col("_bracket")[1])
    )
    counts = (
        lookup_join(values, group_bounds, keys)
        .groupBy(*keys, "_size", clamped.alias("_value"))
        .count()
    )
    ranked = with_running_total(counts, "_up_to", F.col("count"), ["_value"], keys)

    # Use decimal arithmetic so that whole-number positions are exact.
    position = F.lit(round(Decimal(quantile), 12)) * (F.col("_size") - 1)
    lower = F.min(F.when(F.col("_up_to") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_up_to") > F.ceil(position), F.col("_value")))
    fraction = F.first(position - F.floor(position)).cast("double")
    return ranked.groupBy(*keys).agg((lower + fraction * (upper - lower)).alias(name))
