"""Plans for alerts and their review by analysts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.jobs.alert_table import AlertTable
from tillwatch.operators.alerts import (
    filter_alerts_by_settings,
    of_last_review,
    review_outcomes,
    filter_unreviewed,
    with_reviews,
)
from tillwatch.plans import inputs
from tillwatch.schemas import HYBRID_TABLE_COLUMNS
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import DataDir, read_table
from tillwatch.sources.warehouse import Warehouse

_ALERT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "product_id",
    "product_name",
    "store_location",
    "transaction_amount",
    "return_reason",
    "fraud_prob",
    "anomaly_score",
    "risk_bucket",
)


def suspicious_transactions(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return the transactions for which either model raises an alert, with their features, scores and labels."""
    return inputs.load_alerts(spark, data_dir, rules).select(*HYBRID_TABLE_COLUMNS)


def open_alerts(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return the alerts that have not been reviewed yet."""
    alerts = (
        inputs.load_alerts(spark, data_dir, rules)
        .select(*_ALERT_COLUMNS)
        .drop("product_name")
    )
    return filter_unreviewed(alerts, inputs.read_reviews(spark, data_dir))


def alerts_by_thresholds(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts using the store's thresholds as of the transaction time, falling back to the chain-wide ones."""
    settings = read_table(spark, data_dir, "alert_thresholds")
    return filter_alerts_by_settings(
        inputs.load_scores(spark, data_dir, rules), settings, rules
    ).select(
        "transaction_id",
        "timestamp",
        "store_location",
        "fraud_prob",
        "anomaly_score",
        "setting_id",
        "fraud_prob_limit",
        "anomaly_score_limit",
    )


def explain_alerts(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return each alert with the top contributing feature for its fraud probability and for its anomaly score."""
    scorer = inputs.load_scorer(spark, data_dir, rules)
    alerts = scorer.score(inputs.load_features(spark, data_dir)).filter(
        rules.is_alert()
    )
    return scorer.anomaly_model.explain(scorer.fraud_model.explain(alerts)).select(
        "transaction_id",
        "fraud_prob",
        "anomaly_score",
        "fraud_term",
        "fraud_contribution",
        "anomaly_term",
        "anomaly_share",
    )


def export_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    export_folder: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the alerts with their latest verdict and note as CSV to `<export_folder>/alerts`, and read them back."""
    alerts = inputs.load_alerts(spark, data_dir, rules).select(*_ALERT_COLUMNS)
    report = with_reviews(
        alerts,
        inputs.read_reviews(spark, data_dir),
        of_last_review("verdict"),
        of_last_review("note"),
    )
    output_path = f"{export_folder or new_scratch_path(spark, 'export')}/alerts"
    write_csv(report, output_path)
    return read_csv(spark, output_path, report.schema)


def mark_alerts_reviewed(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the reviews into the stored `alert_status` table, which has one row per alerted transaction id."""
    warehouse = (warehouse or Warehouse.temporary(spark)).sized_for(
        inputs.read_history(spark, data_dir)
    )
    table = AlertTable(warehouse, inputs.load_alerts(spark, data_dir, rules))
    table.merge_reviews(inputs.read_reviews(spark, data_dir))
    return table.read()


def alert_review_outcomes(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize review coverage, time to review and confirmed alerts by month."""
    return review_outcomes(
        inputs.load_alerts(spark, data_dir, rules), inputs.read_reviews(spark, data_dir)
    )
