"""Training and tuning of the fraud and anomaly models. Saved models use the same table schema as deployed ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.functions.outcomes import is_labeled
from tillwatch.models import selection
from tillwatch.models.anomaly import ANOMALY_INPUTS
from tillwatch.models.fraud import FRAUD_INPUTS
from tillwatch.models.kmeans import NUM_CLUSTERS, fit_anomaly_model, refine_centroids
from tillwatch.models.logistic import fit_fraud_model
from tillwatch.operators.alerts import with_reviewed_label
from tillwatch.operators.evaluation import classifier_metrics
from tillwatch.operators.scoring import (
    with_fraud_prob,
    with_model_inputs,
    with_prediction,
)
from tillwatch.plans import inputs
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.tables import DataDir
from tillwatch.sources.warehouse import ANOMALY_MODEL, FRAUD_MODEL, Warehouse


def train_fraud_model(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    strength: float = 0.0,
) -> DataFrame:
    """Fit the classifier on the labeled history, save it as `fraud_model`, and return its weights."""
    with scratch_scope(spark):
        model = fit_fraud_model(
            _materialize_examples(spark, data_dir), strength=strength
        )
    return (warehouse or Warehouse.temporary(spark)).replace(
        FRAUD_MODEL, model.to_table(spark)
    )


def holdout_fraud_model(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit the classifier with 20% of IDs held out, score all labeled rows, and save `holdout_metrics`."""
    examples_df = _materialize_examples(
        spark, data_dir, "transaction_id", selection.is_held_out().alias("held_out")
    )
    predictions_df = with_prediction(
        fit_fraud_model(examples_df.filter(~F.col("held_out"))).score(examples_df)
    )
    metrics_df = classifier_metrics(predictions_df.filter("held_out"))
    (warehouse or Warehouse.temporary(spark)).replace("holdout_metrics", metrics_df)
    return predictions_df.select(
        "transaction_id", "fraud_flag", "held_out", "fraud_prob", "predicted_fraud_flag"
    )


def tune_fraud_model(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare regularization strengths on the holdout set and save the best model as `fraud_model`."""
    with scratch_scope(spark):
        examples_df = _materialize_examples(
            spark, data_dir, selection.is_held_out().alias("held_out")
        )
        best_model, metrics_df = selection.compare_strengths(examples_df)
    (warehouse or Warehouse.temporary(spark)).replace(
        FRAUD_MODEL, best_model.to_table(spark)
    )
    return metrics_df


def backtest_fraud_model(
    spark: SparkSession, data_dir: DataDir, strength: float = 0.001
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each month with a classifier trained on all earlier data."""
    return selection.backtest(
        _materialize_examples(spark, data_dir, "timestamp"), strength
    )


def retrain_with_reviews(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Retrain with analyst verdicts overriding labels, save `retrained_fraud_model`, and return old and new scores."""
    scored_df = with_fraud_prob(
        inputs.load_features(spark, data_dir),
        inputs.fraud_model(spark, data_dir),
        "deployed_prob",
    )
    output_columns = ("transaction_id", "label", "from_review", "deployed_prob")
    examples_df = materialize(
        with_reviewed_label(scored_df, inputs.read_reviews(spark, data_dir)).select(
            *output_columns, *FRAUD_INPUTS
        )
    )
    model = fit_fraud_model(examples_df, "label")
    (warehouse or Warehouse.temporary(spark)).replace(
        "retrained_fraud_model", model.to_table(spark)
    )
    return model.score(examples_df, "retrained_prob").select(
        *output_columns, "retrained_prob"
    )


def train_anomaly_model(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Fit k-means on the full history, save the model as `anomaly_model`, and return its centroids."""
    with scratch_scope(spark):
        model = fit_anomaly_model(
            _materialize_points(spark, data_dir, *ANOMALY_INPUTS), num_clusters
        )
    return (warehouse or Warehouse.temporary(spark)).replace(
        ANOMALY_MODEL, model.to_table(spark)
    )


def choose_cluster_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the history's explained variance for two to eight clusters, for use with the elbow method."""
    with scratch_scope(spark):
        return selection.compare_cluster_counts(
            _materialize_points(spark, data_dir, *ANOMALY_INPUTS)
        )


def refine_anomaly_model(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Refit the deployed centroids on current data, preserving their IDs, and save `refined_anomaly_model`."""
    deployed_model = inputs.anomaly_model(spark, data_dir)
    with scratch_scope(spark):
        model, cluster_sizes = refine_centroids(
            _materialize_points(spark, data_dir, *deployed_model.encoding.inputs),
            deployed_model,
            iterations,
        )
    model_df = (warehouse or Warehouse.temporary(spark)).replace(
        "refined_anomaly_model", model.to_table(spark)
    )
    size_by_centroid = F.map_from_arrays(
        constant_array(model.centroid_ids, "long"),
        constant_array(cluster_sizes, "long"),
    )
    return model_df.select(
        "centroid_id",
        "term",
        "coordinate",
        size_by_centroid[F.col("centroid_id")].alias("members"),
    )


def _materialize_examples(
    spark: SparkSession, data_dir: DataDir, *more_columns: Column | str
) -> DataFrame:
    """Materialize the labeled rows for iterative training. Their window features still include unlabeled rows."""
    labeled_df = inputs.load_features(spark, data_dir).filter(is_labeled())
    return materialize(labeled_df.select("fraud_flag", *FRAUD_INPUTS, *more_columns))


def _materialize_points(
    spark: SparkSession, data_dir: DataDir, *columns: str
) -> DataFrame:
    return materialize(
        with_model_inputs(inputs.load_features(spark, data_dir)).select(*columns)
    )
