"""Chart data for the report. Each result is small enough to plot, regardless of input size.

The scored DataFrame is scanned more than once and should be materialized.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.functions.statistics import sigma_limit
from tillwatch.operators.distributions import density_curve, histogram
from tillwatch.operators.ranking import with_position
from tillwatch.operators.sampling import SEED, exact_sample
from tillwatch.sources.scratch import materialize
from tillwatch.sources.small_tables import collect_at_most

PROBABILITY_BINS = 40
SCORE_BINS = 50
SAMPLE_SIZE = 15_000
SAMPLE_COLUMNS = (
    "transaction_id",
    "timestamp",
    "fraud_prob",
    "anomaly_score",
    "hybrid_risk_label",
)

# Maximum number of categories in a heat map. Matches Spark's default limit on pivot values.
MAX_AXIS_LENGTH = 10_000


def _filter_labeled_rows(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("fraud_flag").isNotNull())


class Scales(NamedTuple):
    """Global statistics required to build the histograms and the scatter plot."""

    rows: int
    probabilities: tuple[float | None, float | None]
    scores: tuple[float | None, float | None]
    threshold: float | None

    @classmethod
    def of(cls, scored: DataFrame) -> "Scales":
        """Compute the statistics in one pass. The probability bounds are None without a `fraud_flag` column."""
        has_labels = "fraud_flag" in scored.columns
        probability = F.expr(
            "if(fraud_flag IS NULL, NULL, fraud_prob)" if has_labels else "double(NULL)"
        )
        extents = [
            F.array(F.min(column), F.max(column))
            for column in (probability, "anomaly_score")
        ]
        return cls(
            *scored.agg(F.count("*"), *extents, sigma_limit("anomaly_score")).first()
        )


def probability_histogram(
    scored: DataFrame, num_bins: int = PROBABILITY_BINS, scales: Scales | None = None
) -> DataFrame:
    """Return a histogram of fraud probability for each value of fraud_flag."""
    return histogram(
        _filter_labeled_rows(scored),
        "fraud_prob",
        num_bins,
        ["fraud_flag"],
        scales and scales.probabilities,
    )


def probability_curves(scored: DataFrame) -> DataFrame:
    return density_curve(
        _filter_labeled_rows(scored), "fraud_prob", ["fraud_flag"]
    ).drop("values", "span")


def score_histogram(
    scored: DataFrame, num_bins: int = SCORE_BINS, scales: Scales | None = None
) -> DataFrame:
    """Return a histogram of anomaly scores, with the three-sigma line as `threshold`."""
    scales = scales or Scales.of(scored)
    counts = histogram(scored, "anomaly_score", num_bins, extent=scales.scores).drop(
        "density"
    )
    return counts.withColumn("threshold", F.lit(scales.threshold).cast("double"))


def score_curve(scored: DataFrame, num_bins: int = SCORE_BINS) -> DataFrame:
    """Return the anomaly score density, with `scaled_count` for overlaying on a histogram of `num_bins` bins."""
    scaled_count = F.col("density") * F.col("values") * F.col("span") / num_bins
    return (
        density_curve(scored, "anomaly_score")
        .withColumn("scaled_count", scaled_count)
        .drop("values", "span")
    )


def quadrant_sample(
    scored: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    scales: Scales | None = None,
) -> DataFrame:
    """Sample points for the scatter plot of both scores, with the three-sigma line as `threshold`."""
    scales = scales or Scales.of(scored)
    points = exact_sample(
        scored.select(*SAMPLE_COLUMNS), sample_size, seed, scales.rows
    )
    return points.withColumn("threshold", F.lit(scales.threshold).cast("double"))


def heat_map_cells(scored: DataFrame) -> DataFrame:
    """Return mean fraud probability per store and category, numbered in code point order; null for missing pairs."""
    store = F.col("store_location")
    category = F.col("product_category")
    means = materialize(
        scored.filter(store.isNotNull() & category.isNotNull())
        .groupBy(store, category)
        .agg(F.avg("fraud_prob").alias("avg_fraud_prob"))
    )
    categories = _collect_axis_values(means, "product_category")
    return (
        means.groupBy(store)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(category, "avg_fraud_prob"))
            ).alias("_by_category")
        )
        .transform(with_position, "row_no", [store])
        .select(
            "*",
            F.posexplode(constant_array(categories, "string")).alias(
                "_index", "product_category"
            ),
        )
        .select(
            store,
            category,
            F.col("row_no").cast("int"),
            (F.col("_index") + 1).alias("column_no"),
            F.col("_by_category")[category].alias("avg_fraud_prob"),
        )
    )


def pivot_heat_map(cells: DataFrame) -> DataFrame:
    """Pivot the output of `heat_map_cells` to one row per store and one column per category.

    Column names are prefixed with the category number, as Spark resolves names case-insensitively (`Toys`, `toys`).
    """
    labeled = cells.withColumn(
        "_label", F.format_string("%02d %s", "column_no", "product_category")
    )
    distinct_labels = labeled.select("column_no", "_label").distinct()
    pivot_values = [
        label
        for _, label in sorted(
            collect_at_most(distinct_labels, MAX_AXIS_LENGTH, "categories")
        )
    ]
    pivoted = (
        labeled.groupBy("row_no", "store_location")
        .pivot("_label", pivot_values)
        .agg(F.max("avg_fraud_prob"))
    )
    return pivoted.orderBy("row_no")


def _collect_axis_values(cells: DataFrame, column: str) -> list[str]:
    values = collect_at_most(
        cells.select(column).distinct(),
        MAX_AXIS_LENGTH,
        f"values of {column} for a heat map",
    )
    return sorted(value for (value,) in values)
