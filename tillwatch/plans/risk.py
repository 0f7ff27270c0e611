"""Risk and return reports by store, category, product, day and month."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.operators import returns, risk_views
from tillwatch.operators.audits import RETURN_FRAUD, findings_by_product_store
from tillwatch.operators.losses import refund_losses
from tillwatch.plans import inputs
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import DataDir


def store_risk(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate returns, mean scores and flagged transactions by store and category, ranked by investigation priority."""
    return risk_views.rank_stores(
        risk_views.store_totals(inputs.load_scores(spark, data_dir, rules), rules)
    )


def product_risk(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate scores by product, ranked by the share of transactions flagged by either model."""
    totals_df = risk_views.product_totals(
        inputs.load_scores(spark, data_dir, rules), rules
    )
    return risk_views.rank_products(materialize(totals_df))


def risk_trend(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return daily and seven-day transaction counts for each risk bucket."""
    return risk_views.buckets_by_day(inputs.load_scores(spark, data_dir, rules))


def risk_quadrant_counts(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Count transactions and known fraud cases flagged by the fraud model, the anomaly model, both or neither."""
    return risk_views.count_quadrants(inputs.load_scores(spark, data_dir, rules), rules)


def score_quantiles_by_store(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the median and upper percentiles of both scores per store, for tuning alert thresholds."""
    return risk_views.score_quantiles(inputs.load_scores(spark, data_dir))


def score_trend_by_category(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare both scores month over month for each category, to detect drift."""
    return risk_views.scores_by_month(inputs.load_scores(spark, data_dir))


def return_fraud_hotspots(
    spark: SparkSession,
    data_dir: DataDir,
    top: int = 10,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """List each store's `top` products by the number of returns that raise an alert."""
    return risk_views.return_hotspots(
        inputs.load_scores(spark, data_dir, rules), top, rules
    )


def suspicious_returns_by_product_store(
    spark: SparkSession, data_dir: DataDir, label: str = RETURN_FRAUD
) -> DataFrame:
    """Aggregate audit findings matching `label` (return fraud by default) by product and store."""
    return findings_by_product_store(
        inputs.read_audited_transactions(spark, data_dir), label
    )


def return_reason_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count total and fraudulent returns by category, month and return reason."""
    return returns.reasons_by_month(inputs.read_history(spark, data_dir))


def return_loss_report(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Report refunds, expected loss, and known fraud caught or missed by alerts, by store and month."""
    return refund_losses(inputs.load_scores(spark, data_dir, rules), rules)
