"""Histograms and density curves. Inputs are scanned twice (first for the range) and should be materialized."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import lookup_join
from tillwatch.sources.scratch import materialize

CURVE_POINTS = 200

# Values are pre-aggregated into this many grid cells per bandwidth. The resulting density error
# is below 1%, even far out in a kernel's tail.
_CELLS_PER_BANDWIDTH = 160

# Beyond this many bandwidths, a Gaussian kernel underflows a double.
_KERNEL_RADIUS = 39


def histogram(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    keys: Sequence[str] = (),
    extent: Sequence[float | None] | None = None,
) -> DataFrame:
    """Count each group's non-null values in equal-width bins over the global range, including empty bins.

    `density` normalizes a group's counts to an area of 1; it is null if all values are equal. If the minimum and
    maximum are known, passing them as `extent` saves a scan.
    """
    values = df.filter(F.col(value_col).isNotNull())
    low, high = (
        bound or 0.0
        for bound in extent or values.agg(F.min(value_col), F.max(value_col)).first()
    )
    bin_width = (high - low) / num_bins
    bin_index = (
        F.least(F.floor((F.col(value_col) - low) / bin_width), F.lit(num_bins - 1))
        if bin_width
        else F.lit(0)
    )
    counts = values.groupBy(*keys, bin_index.cast("int").alias("bin")).agg(
        F.count("*").alias("transactions")
    )
    bin_start = low + F.col("bin") * bin_width
    return _densify_axis(counts, keys, "bin", num_bins, "transactions").select(
        *keys,
        "bin",
        bin_start.alias("bin_start"),
        (bin_start + bin_width).alias("bin_end"),
        "transactions",
        F.try_divide("transactions", F.col("_total") * bin_width).alias("density"),
    )


def density_curve(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate each group's Gaussian kernel density (Scott's rule) at evenly spaced points over the global range.

    `values` is the group size and `span` is the width of the range. Groups with zero variance are omitted.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("_value")
    )
    group_stats = materialize(
        values.groupBy(*keys).agg(
            F.count("*").alias("values"),
            (F.stddev_samp("_value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )
    low, high = (
        bound or 0.0 for bound in group_stats.agg(F.min("_low"), F.max("_high")).first()
    )
    step = (high - low) / (num_points - 1)
    bandwidth = F.col("bandwidth")
    kde_params = group_stats.filter(
        (F.col("_low") < F.col("_high")) & (bandwidth > 0)
    ).select(*keys, "values", "bandwidth")

    cells = (
        lookup_join(values, kde_params, keys)
        .filter(bandwidth.isNotNull())
        .groupBy(
            *keys,
            "bandwidth",
            F.rint(F.col("_value") / bandwidth * _CELLS_PER_BANDWIDTH),
        )
        .agg(F.count("*").alias("_weight"), F.avg("_value").alias("_center"))
    )
    support_radius = _KERNEL_RADIUS * bandwidth
    first_point = F.greatest(
        F.floor((F.col("_center") - support_radius - low) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((F.col("_center") + support_radius - low) / step), F.lit(num_points - 1)
    )
    x = low + F.col("point") * step
    kernel_sums = (
        cells.withColumn(
            "point",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*keys, "point")
        .agg(
            F.sum(
                F.col("_weight")
                * F.exp(-(((x - F.col("_center")) / bandwidth) ** 2) / 2)
            ).alias("_height")
        )
    )
    density = F.col("_height") / (F.col("values") * bandwidth * math.sqrt(math.tau))
    return lookup_join(
        _densify_axis(kernel_sums, keys, "point", num_points, "_height"),
        kde_params,
        keys,
    ).select(
        *keys,
        "point",
        x.alias("x"),
        "bandwidth",
        density.alias("density"),
        "values",
        F.lit(high - low).alias("span"),
    )


def _densify_axis(
    sparse_df: DataFrame,
    keys: Sequence[str],
    axis_col: str,
    axis_length: int,
    measure_col: str,
) -> DataFrame:
    """Return one row per group and axis position, filling gaps with 0 and adding the group's `_total`."""
    by_position = F.map_from_entries(F.collect_list(F.struct(axis_col, measure_col)))
    return (
        sparse_df.groupBy(*keys)
        .agg(by_position.alias("_by_position"), F.sum(measure_col).alias("_total"))
        .filter(F.col("_total").isNotNull())
        .withColumn(axis_col, F.explode(F.sequence(F.lit(0), F.lit(axis_length - 1))))
        .select(
            *keys,
            axis_col,
            F.zeroifnull(F.col("_by_position")[F.col(axis_col)]).alias(measure_col),
            "_total",
        )
    )
