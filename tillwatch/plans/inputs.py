"""Shared plan inputs: a data folder's transaction history, its features, and the scores of the deployed models.

If the folder is a warehouse with features or scores built from the same version of the history, those are reused.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.jobs.stages import scores_origin
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.fraud import FraudModel
from tillwatch.operators.features import feature_table
from tillwatch.operators.scoring import RiskScorer, with_anomaly_score, with_fraud_prob
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import DataDir, read_if_current, read_table
from tillwatch.sources.warehouse import FEATURES, HYBRID_DETECTION, get_source_version


def read_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "retail_transactions")


def read_reviews(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "alert_reviews")


def read_audited_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "labeled_transactions")


def fraud_model(spark: SparkSession, data_dir: DataDir) -> FraudModel:
    return FraudModel.from_table(read_table(spark, data_dir, "deployed_fraud_model"))


def anomaly_model(spark: SparkSession, data_dir: DataDir) -> AnomalyModel:
    return AnomalyModel.from_table(
        read_table(spark, data_dir, "deployed_anomaly_model")
    )


def load_scorer(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> RiskScorer:
    return RiskScorer(
        fraud_model(spark, data_dir), anomaly_model(spark, data_dir), rules
    )


def load_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    transactions = read_history(spark, data_dir)
    return read_if_current(
        spark, data_dir, FEATURES, lambda: get_source_version(transactions)
    ) or feature_table(transactions)


def read_stored_scores(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame | None:
    def get_expected_version() -> str:
        return scores_origin(
            get_source_version(read_history(spark, data_dir)),
            load_scorer(spark, data_dir, rules),
        )

    return read_if_current(spark, data_dir, HYBRID_DETECTION, get_expected_version)


def fraud_scored(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_stored_scores(spark, data_dir) or with_fraud_prob(
        load_features(spark, data_dir), fraud_model(spark, data_dir)
    )


def anomaly_scored(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    stored_scores = read_stored_scores(spark, data_dir)
    return stored_scores or with_anomaly_score(
        load_features(spark, data_dir), anomaly_model(spark, data_dir)
    )


def load_materialized_scores(
    spark: SparkSession,
    data_dir: DataDir,
    columns: Sequence[str],
    rules: RiskRules = DEFAULT_RULES,
    score: Callable[[SparkSession, DataDir], DataFrame] | None = None,
) -> DataFrame:
    """Return the given columns of the scored history, materialized for multiple passes.

    Uses the stored scores if they are current. Otherwise materializes the result of `score`
    (`load_scores` by default) in the scratch space.
    """
    if stored_scores := read_stored_scores(spark, data_dir, rules):
        return stored_scores.select(*columns)
    return materialize(
        (
            score(spark, data_dir) if score else load_scores(spark, data_dir, rules)
        ).select(*columns)
    )


def load_scores(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    return read_stored_scores(spark, data_dir, rules) or load_scorer(
        spark, data_dir, rules
    ).score(load_features(spark, data_dir))


def load_alerts(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    return load_scores(spark, data_dir, rules).filter(rules.is_alert())
