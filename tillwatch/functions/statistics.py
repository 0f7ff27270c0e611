"""Aggregate expressions shared across reports."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

OUTLIER_SIGMAS = 3.0


def sigma_limit(value_col: str, sigmas: float = OUTLIER_SIGMAS) -> Column:
    """Return the mean plus `sigmas` sample standard deviations, or null for fewer than two values.

    Floating-point rounding can put the mean of identical values just below them, making them all
    outliers. To prevent this, the mean is clamped to at least the minimum value.
    """
    return F.greatest(F.avg(value_col), F.min(value_col)) + sigmas * F.stddev_samp(
        value_col
    )


def sigma_limit_of_counts(
    count_col: str, sigmas: float = OUTLIER_SIGMAS, window: WindowSpec | None = None
) -> Column:
    """Compute `sigma_limit` for integer counts over a group or window.

    A count can fall exactly on the threshold. Integer sums are exact, so unlike `stddev_samp` they
    give the same comparison result regardless of row order.
    """
    count = F.col(count_col).cast("double")
    aggregates = F.count(count), F.sum(count), F.sum(count * count)
    n, total, sum_squares = (
        aggregate.over(window) if window else aggregate for aggregate in aggregates
    )
    variance = F.try_divide(
        F.greatest(n * sum_squares - total * total, F.lit(0.0)), n * (n - 1)
    )
    return total / n + sigmas * F.sqrt(variance)


def share_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy the condition."""
    return F.try_divide(F.count_if(condition), F.count("*"))
