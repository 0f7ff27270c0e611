"""Feature engineering, model scoring and risk labeling for transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.jobs.risk import RiskJob, ScoringJob
from tillwatch.jobs.stages import anomaly_origin
from tillwatch.jobs.upserts import FeatureTable
from tillwatch.models.kmeans import NUM_CLUSTERS
from tillwatch.operators.audits import with_findings
from tillwatch.operators.features import feature_table
from tillwatch.operators.scoring import (
    anomaly_table,
    join_scores_by_id,
    with_fraud_prob,
    with_prediction,
)
from tillwatch.plans import inputs
from tillwatch.schemas import (
    FEATURE_TABLE_COLUMNS,
    PREDICTION_COLUMNS,
    TRANSACTION_COLUMNS,
    WINDOW_FEATURES,
)
from tillwatch.sources.partitioned import new_update_id
from tillwatch.sources.tables import DataDir, read_table
from tillwatch.sources.warehouse import (
    FEATURES,
    HYBRID_DETECTION,
    KMEANS_SCORED,
    Warehouse,
    get_source_version,
)


def build_features(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `features` with transactions and their rolling 30-day product sales, return and price features."""
    history_df = inputs.read_history(spark, data_dir)
    return (warehouse or Warehouse.temporary(spark)).replace(
        FEATURES, feature_table(history_df), get_source_version(history_df)
    )


def build_labeled_features(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `labeled_features` with features plus the audit count and most frequent finding per transaction ID."""
    labeled_df = with_findings(
        inputs.load_features(spark, data_dir),
        inputs.read_audited_transactions(spark, data_dir),
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.replace(
        "labeled_features", labeled_df.select(*FEATURE_TABLE_COLUMNS, "audits")
    )


def predict_fraud(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return the deployed classifier's prediction and both class probabilities for each transaction."""
    predictions_df = with_prediction(inputs.fraud_scored(spark, data_dir), rules)
    return predictions_df.select(*FEATURE_TABLE_COLUMNS, *PREDICTION_COLUMNS)


def assign_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each transaction a cluster using the deployed anomaly model, and list all centroids nearest first."""
    return anomaly_table(
        inputs.load_features(spark, data_dir), inputs.anomaly_model(spark, data_dir)
    ).select(
        "transaction_id",
        "transaction_amount",
        "product_id",
        "product_name",
        "store_location",
        "return_reason",
        "centroid_id",
        "nearest_centroids_distance",
    )


def score_anomalies(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `kmeans_scored` and return each transaction's distance to its nearest centroid."""
    warehouse = warehouse or Warehouse.temporary(spark)
    model = inputs.anomaly_model(spark, data_dir)
    source_version = anomaly_origin(
        get_source_version(inputs.read_history(spark, data_dir)), model
    )
    scored_df = warehouse.replace(
        KMEANS_SCORED,
        anomaly_table(inputs.load_features(spark, data_dir), model),
        source_version,
    )
    return scored_df.drop("nearest_centroids_distance")


def hybrid_detection(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite `hybrid_detection` by joining features, fraud predictions and anomaly scores on transaction ID.

    The `features` and `kmeans_scored` tables are rebuilt first if missing or stale. An ID shared by n rows fans out
    to n^3 rows, and rows with a null ID get no scores. `score_risk_job` builds the same table with exactly one row
    per transaction.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    history_df = inputs.read_history(spark, data_dir)
    model = inputs.anomaly_model(spark, data_dir)
    source_version = get_source_version(history_df)
    warehouse.renew(FEATURES, source_version, lambda: feature_table(history_df))
    features_df = warehouse.read(FEATURES)
    warehouse.renew(
        KMEANS_SCORED,
        anomaly_origin(source_version, model),
        lambda: anomaly_table(features_df, model),
    )
    predictions_df = with_fraud_prob(features_df, inputs.fraud_model(spark, data_dir))
    hybrid_df = join_scores_by_id(
        features_df, predictions_df, warehouse.read(KMEANS_SCORED), rules
    )
    return warehouse.replace(HYBRID_DETECTION, hybrid_df)


def hybrid_rows_with_probability(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return a flat table for analysts with each transaction's scalar fraud and anomaly scores and risk label."""
    return inputs.load_scores(spark, data_dir, rules).select(
        "transaction_id",
        "timestamp",
        "product_id",
        "product_name",
        "product_category",
        "store_location",
        "transaction_amount",
        "return_reason",
        "fraud_flag",
        "predicted_fraud_flag",
        "fraud_prob",
        "anomaly_score",
        "hybrid_risk_label",
    )


def score_risk_job(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily job: overwrite `features` and `hybrid_detection` using the deployed models, without retraining."""
    model_dfs = read_table(spark, data_dir, "deployed_fraud_model"), read_table(
        spark, data_dir, "deployed_anomaly_model"
    )
    job = ScoringJob(
        warehouse or Warehouse.temporary(spark),
        inputs.read_history(spark, data_dir),
        *model_dfs,
        rules,
    )
    return _select_flat_columns(job.run())


def run_risk_job(
    spark: SparkSession,
    csv_path: str,
    warehouse: Warehouse | None = None,
    report_folder: str | None = None,
    num_clusters: int = NUM_CLUSTERS,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full job: load CSV files, train both models, overwrite `hybrid_detection` and write the report."""
    warehouse = warehouse or Warehouse.temporary(spark)
    job = RiskJob(
        warehouse,
        csv_path,
        report_folder or warehouse.path("report"),
        num_clusters,
        rules,
    )
    return _select_flat_columns(job.run()).drop("centroid_id")


def refresh_risk_table(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the transaction feed into `scored_transactions` and return the rescored rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    scorer = inputs.load_scorer(spark, data_dir, rules)
    table = FeatureTable(
        warehouse, "scored_transactions", inputs.read_history(spark, data_dir), scorer
    )
    update_id = new_update_id()
    partitions = table.merge(update_id, read_table(spark, data_dir, "transaction_feed"))
    rescored_df = table.read(partitions).filter(F.col("revised_by") == update_id)
    return rescored_df.select(
        "transaction_id",
        "product_id",
        "store_location",
        "timestamp",
        F.col("feed_id").isNotNull().alias("from_feed"),
        *WINDOW_FEATURES,
        "fraud_prob",
        "anomaly_score",
        "risk_bucket",
    )


def _select_flat_columns(hybrid: DataFrame) -> DataFrame:
    return hybrid.select(
        *TRANSACTION_COLUMNS,
        *WINDOW_FEATURES,
        "predicted_fraud_flag",
        "fraud_prob",
        "centroid_id",
        "anomaly_score",
        "hybrid_risk_label",
        "risk_bucket",
    )
