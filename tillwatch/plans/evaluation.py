"""Plans that evaluate the deployed models and their thresholds against known fraud."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.operators import evaluation
from tillwatch.operators.anomalies import CONTAMINATION
from tillwatch.operators.audits import detection_by_finding
from tillwatch.plans import inputs
from tillwatch.sources.tables import DataDir


def evaluate_fraud_model(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the deployed classifier's precision, recall, accuracy, F1, log loss and ROC AUC on labelled history."""
    return evaluation.classifier_metrics(
        inputs.fraud_scored(spark, data_dir), rules=rules
    )


def fraud_model_calibration(
    spark: SparkSession, data_dir: DataDir, bands: int = 10
) -> DataFrame:
    """Compare predicted probabilities with observed fraud rates, since the thresholds assume a calibrated model."""
    return evaluation.calibration(inputs.fraud_scored(spark, data_dir), bands)


def fraud_auc_by_store_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate ROC AUC per store to within 0.001. A low value marks a store where the classifier performs poorly."""
    return evaluation.approximate_auc(
        inputs.fraud_scored(spark, data_dir), "store_location"
    )


def hybrid_label_performance(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize known fraud by hybrid label and risk bucket to show each model's contribution."""
    return evaluation.fraud_by_label(inputs.load_scores(spark, data_dir, rules))


def alert_threshold_sweep(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute alert volume, precision and recall over a grid of thresholds, to tune them to the team's capacity."""
    return evaluation.sweep_thresholds(inputs.load_scores(spark, data_dir))


def anomaly_cutoff_comparison(
    spark: SparkSession,
    data_dir: DataDir,
    contamination: float = CONTAMINATION,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the three-sigma, contamination and two fixed thresholds by cost and fraud detected."""
    return evaluation.compare_cutoffs(
        inputs.load_scores(spark, data_dir, rules), contamination, rules
    )


def anomaly_type_detection(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Count the cases that one model, both or neither would have detected, per type of audit finding."""
    return detection_by_finding(
        inputs.load_scores(spark, data_dir, rules),
        inputs.read_audited_transactions(spark, data_dir),
        rules,
    )
