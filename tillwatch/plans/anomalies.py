"""Anomaly detection plans for transactions, products and return profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.functions.statistics import OUTLIER_SIGMAS
from tillwatch.models.kmeans import NUM_CLUSTERS, fit_anomaly_model
from tillwatch.operators.anomalies import (
    CONTAMINATION,
    flag_against_baseline,
    flag_by_contamination,
    flag_by_sigmas,
)
from tillwatch.operators.returns import product_behaviour, with_probes
from tillwatch.operators.risk_views import describe_clusters
from tillwatch.operators.sampling import SEED, shuffle_rows
from tillwatch.plans import inputs
from tillwatch.schemas import RETURN_PROFILE_SCHEMA, TRANSACTION_COLUMNS
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.scratch import materialize, new_scratch_path
from tillwatch.sources.tables import DataDir, read_table

_CLUSTER_COLUMNS = ("centroid_id", "anomaly_score")
_FLAG_COLUMNS = ("centroid_id", "normalized_distance", "threshold", "is_anomaly")


def anomaly_view(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return each transaction's anomaly score and label, with an anomaly flag independent of the classifier."""
    return inputs.load_scores(spark, data_dir, rules).select(
        "product_id",
        "transaction_amount",
        "return_reason",
        "fraud_flag",
        "anomaly_score",
        "hybrid_risk_label",
        rules.is_anomalous().alias("is_anomaly"),
    )


def sigma_outliers(
    spark: SparkSession, data_dir: DataDir, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return the transactions whose anomaly score is more than `sigmas` standard deviations above the mean."""
    scored_df = inputs.load_materialized_scores(
        spark,
        data_dir,
        TRANSACTION_COLUMNS + _CLUSTER_COLUMNS,
        score=inputs.anomaly_scored,
    )
    return flag_by_sigmas(scored_df, sigmas).filter("is_anomaly").drop("is_anomaly")


def detect_anomalies(
    spark: SparkSession, data_dir: DataDir, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return the top `contamination` fraction of transactions by centroid distance, normalized by cluster radius."""
    scored_df = inputs.load_materialized_scores(
        spark,
        data_dir,
        TRANSACTION_COLUMNS + _CLUSTER_COLUMNS,
        score=inputs.anomaly_scored,
    )
    return (
        flag_by_contamination(scored_df, contamination)
        .filter("is_anomaly")
        .select(*TRANSACTION_COLUMNS, *_FLAG_COLUMNS)
    )


def detect_anomalies_approx(
    spark: SparkSession, data_dir: DataDir, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return all transactions, with approximately the `contamination` fraction flagged.

    The threshold comes from a quantile sketch, which saves a pass over the data.
    """
    id_columns = ("transaction_id", "product_id", "store_location")
    scored_df = inputs.load_materialized_scores(
        spark, data_dir, id_columns + _CLUSTER_COLUMNS, score=inputs.anomaly_scored
    )
    return flag_by_contamination(scored_df, contamination, approximate=True).select(
        *id_columns, *_FLAG_COLUMNS
    )


def cluster_profile(
    spark: SparkSession, data_dir: DataDir, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Profile the behaviour of each deployed cluster by its size, scores, returns and known fraud."""
    centroid_ids = inputs.anomaly_model(spark, data_dir).centroid_ids
    return describe_clusters(
        inputs.anomaly_scored(spark, data_dir), centroid_ids, rules
    )


def unusual_products(
    spark: SparkSession, data_dir: DataDir, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the products by return rate, damage rate and price, and flag the outliers."""
    products = materialize(product_behaviour(inputs.read_history(spark, data_dir)))
    model = fit_anomaly_model(
        products,
        num_clusters,
        ["return_rate", "damaged_rate", "avg_amount"],
        categories=[],
    )
    return flag_by_sigmas(model.score(products)).drop("threshold")


def detect_profile_anomalies(
    spark: SparkSession,
    data_dir: DataDir,
    num_clusters: int = NUM_CLUSTERS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Flag anomalous return profiles. Probes are scored but held out of training to show what the model detects."""
    profiles = _load_profiles_with_probes(spark, data_dir)
    is_real = ~F.col("is_probe")
    feature_columns = ["return_rate", "avg_transaction_amount", "days_since_purchase"]
    model = fit_anomaly_model(
        profiles.filter(is_real), num_clusters, feature_columns, categories=[]
    )
    flagged_df = flag_against_baseline(model.score(profiles), is_real, contamination)
    return flagged_df.select(
        *profiles.columns, *_CLUSTER_COLUMNS, "normalized_distance", "is_anomaly"
    )


def inject_and_shuffle(
    spark: SparkSession,
    data_dir: DataDir,
    export_folder: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write the shuffled return profiles and probes as an unlabelled test set, and return the labelled rows."""
    shuffled_df = shuffle_rows(_load_profiles_with_probes(spark, data_dir), seed)
    write_csv(
        shuffled_df.select(RETURN_PROFILE_SCHEMA.names),
        f"{export_folder or new_scratch_path(spark, 'export')}/mixed_profiles",
    )
    return shuffled_df


def _load_profiles_with_probes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    profiles = read_table(spark, data_dir, "return_profiles")
    return with_probes(profiles, read_table(spark, data_dir, "return_profile_probes"))
