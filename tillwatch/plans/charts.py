"""Plans that build chart data, for individual charts or a full report."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.jobs.report import SCORED_COLUMNS, write_report
from tillwatch.operators import charts
from tillwatch.operators.returns import return_rate_matrix
from tillwatch.operators.sampling import SEED
from tillwatch.plans import inputs
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import DataDir


def fraud_probability_histogram(
    spark: SparkSession, data_dir: DataDir, bins: int = charts.PROBABILITY_BINS
) -> DataFrame:
    """Return fraud probability histograms for known fraud and for all other transactions, to show class separation."""
    return charts.probability_histogram(_load_probabilities(spark, data_dir), bins)


def fraud_probability_density(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the density curves for the fraud probability histograms."""
    return charts.probability_curves(_load_probabilities(spark, data_dir))


def anomaly_score_histogram(
    spark: SparkSession, data_dir: DataDir, bins: int = charts.SCORE_BINS
) -> DataFrame:
    """Return the anomaly score histogram with its three-sigma outlier threshold."""
    return charts.score_histogram(_load_anomaly_scores(spark, data_dir), bins)


def anomaly_score_density(
    spark: SparkSession, data_dir: DataDir, bins: int = charts.SCORE_BINS
) -> DataFrame:
    """Return the density curve for the anomaly score histogram."""
    return charts.score_curve(_load_anomaly_scores(spark, data_dir), bins)


def risk_quadrant_sample(
    spark: SparkSession,
    data_dir: DataDir,
    size: int = charts.SAMPLE_SIZE,
    seed: int = SEED,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a reproducible uniform sample of transactions for the scatter plot of the two scores."""
    scored_df = inputs.load_materialized_scores(
        spark, data_dir, charts.SAMPLE_COLUMNS, rules
    )
    return charts.quadrant_sample(scored_df, size, seed)


def store_category_matrix(
    spark: SparkSession, data_dir: DataDir, report_folder: str | None = None
) -> DataFrame:
    """Return the heat map cells of mean fraud probability, and write a copy pivoted by category."""
    cells = charts.heat_map_cells(inputs.fraud_scored(spark, data_dir))
    output_path = (
        f"{report_folder or new_scratch_path(spark, 'report')}/store_category_table"
    )
    charts.pivot_heat_map(cells).write.parquet(output_path, mode="overwrite")
    return cells


def store_return_rate_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the heat map of return rates, with a row per store and a column per main category."""
    return return_rate_matrix(inputs.read_history(spark, data_dir))


def generate_risk_report(
    spark: SparkSession,
    data_dir: DataDir,
    report_folder: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Score the history once, write the data for all five charts to a folder, and return a manifest of the output."""
    scored_df = inputs.load_materialized_scores(spark, data_dir, SCORED_COLUMNS, rules)
    return write_report(
        scored_df,
        inputs.read_history(spark, data_dir),
        report_folder or new_scratch_path(spark, "report"),
    )


def _load_probabilities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return inputs.load_materialized_scores(
        spark, data_dir, ["fraud_flag", "fraud_prob"], score=inputs.fraud_scored
    )


def _load_anomaly_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return inputs.load_materialized_scores(
        spark, data_dir, ["anomaly_score"], score=inputs.anomaly_scored
    )
