"""Outlier detection based on the anomaly scores of an entire table.

Each threshold is computed once and then applied, so `scored` is scanned several times and should be materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.statistics import OUTLIER_SIGMAS, sigma_limit
from tillwatch.models.encoding import MAX_PARAMETERS
from tillwatch.operators.ranking import SKETCH_ACCURACY, exact_quantile
from tillwatch.sources.small_tables import (
    collect_at_most,
    collect_as_literal,
    create_small_dataframe,
)

# Expected fraction of anomalous rows.
CONTAMINATION = 0.023


def sigma_threshold(scored: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> Column:
    """Return the mean anomaly score plus `sigmas` standard deviations as a literal; null with fewer than two rows."""
    return collect_as_literal(scored.agg(sigma_limit("anomaly_score", sigmas)))


def flag_by_sigmas(scored: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Add `threshold` and `is_anomaly`, flagging scores more than `sigmas` standard deviations above the mean."""
    return _flag_above(scored, "anomaly_score", sigma_threshold(scored, sigmas))


def with_cluster_radius(scored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add `radius`, the root mean squared score of the baseline rows in the row's cluster; null if there are none."""
    radii = baseline.groupBy("centroid_id").agg(
        F.sqrt(F.avg(F.col("anomaly_score") ** 2)).alias("radius")
    )
    # Collect once: floating-point sums vary in the last bit between passes, which would move rows across a threshold.
    collected_radii = create_small_dataframe(
        scored.sparkSession,
        collect_at_most(radii, MAX_PARAMETERS, "clusters"),
        radii.schema,
    )
    return scored.join(F.broadcast(collected_radii), "centroid_id", "left")


def with_normalized_distance(scored: DataFrame) -> DataFrame:
    """Add the score divided by its cluster's radius, making clusters with different spreads comparable."""
    normalized = F.zeroifnull(F.try_divide("anomaly_score", "radius"))
    return (
        with_cluster_radius(scored, scored)
        .withColumn("normalized_distance", normalized)
        .drop("radius")
    )


def contamination_threshold(
    normalized: DataFrame, contamination: float, approximate: bool = False
) -> Column:
    """Return the `1 - contamination` quantile of the normalized distance as a literal."""
    if not 0 <= contamination <= 1:
        raise ValueError("the contamination must lie between 0 and 1")
    quantile = 1.0 - contamination
    if approximate:
        return collect_as_literal(
            normalized.agg(
                F.percentile_approx("normalized_distance", quantile, SKETCH_ACCURACY)
            )
        )
    return collect_as_literal(
        exact_quantile(normalized, "threshold", "normalized_distance", quantile)
    )


def flag_by_contamination(
    scored: DataFrame, contamination: float = CONTAMINATION, approximate: bool = False
) -> DataFrame:
    """Add `normalized_distance`, `threshold` and `is_anomaly`, flagging at most the given fraction of rows."""
    normalized = with_normalized_distance(scored)
    threshold = contamination_threshold(normalized, contamination, approximate)
    return _flag_above(normalized, "normalized_distance", threshold)


def flag_against_baseline(
    scored: DataFrame, is_baseline: Column, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag rows as in `flag_by_contamination`, fitting the radii and threshold on baseline rows only.

    A cluster with no spread in the baseline can't be normalized: its rows get a null distance and are not flagged.
    """
    with_radius = with_cluster_radius(scored, scored.filter(is_baseline))
    normalized = with_radius.withColumn(
        "normalized_distance", F.try_divide("anomaly_score", "radius")
    ).drop("radius")
    threshold = contamination_threshold(normalized.filter(is_baseline), contamination)
    return _flag_above(normalized, "normalized_distance", threshold)


def _flag_above(df: DataFrame, score_col: str, threshold: Column) -> DataFrame:
    return df.withColumns(
        {
            "threshold": threshold,
            "is_anomaly": F.coalesce(F.col(score_col) > threshold, F.lit(False)),
        }
    )
