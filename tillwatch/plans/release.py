"""Drift monitoring, model comparison and promotion, evaluated on the history merged with the feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import is_labeled
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.jobs.risk import saved_model_metrics
from tillwatch.models.comparison import compare_clusterings
from tillwatch.models.fraud import FRAUD_INPUTS
from tillwatch.models.logistic import fit_fraud_model
from tillwatch.operators.alerts import with_reviewed_label
from tillwatch.operators.drift import input_drift
from tillwatch.operators.features import with_features
from tillwatch.operators.feed import INSERTED, preview_merge
from tillwatch.operators.scoring import with_model_inputs
from tillwatch.plans import inputs, training
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.tables import DataDir, DataFolder, read_table
from tillwatch.sources.warehouse import Warehouse


def monitor_input_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure each model input's drift between the history and new feed transactions, to detect stale models."""
    features_df = with_model_inputs(
        with_features(_load_merged_transactions(spark, data_dir))
    )
    return input_drift(features_df, F.col("origin") == INSERTED)


def promote_fraud_model(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    strength: float = 0.001,
) -> DataFrame:
    """Retrain the classifier with reviewed labels and promote it if it beats the deployed model on new transactions.

    The models are saved as `candidate_fraud_model` and `deployed_fraud_model` and evaluated on `release_test_rows`,
    the labeled transactions found only in the feed. Metrics are written to `release_metrics`, and the model with the
    lower log loss is copied to `fraud_model_in_service`. A candidate is trained only if the history has both classes.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    with scratch_scope(spark):
        models = {"deployed": inputs.fraud_model(spark, data_dir)}
        labeled_df = with_reviewed_label(
            inputs.load_features(spark, data_dir), inputs.read_reviews(spark, data_dir)
        )
        examples_df = materialize(
            labeled_df.select("label", *FRAUD_INPUTS).filter("label IS NOT NULL")
        )
        if examples_df.select("label").distinct().count() == 2:
            models["candidate"] = fit_fraud_model(examples_df, "label", strength)
        for name, model in models.items():
            warehouse.replace(f"{name}_fraud_model", model.to_table(spark))
        is_test_row = (F.col("origin") == INSERTED) & is_labeled()
        warehouse.replace(
            "release_test_rows",
            with_features(_load_merged_transactions(spark, data_dir)).filter(
                is_test_row
            ),
        )

        def evaluate_model(name: str) -> DataFrame:
            metrics_df = saved_model_metrics(
                warehouse, f"{name}_fraud_model", "release_test_rows"
            )
            return metrics_df.select(F.lit(name).alias("model_name"), "*")

        metrics_df = materialize(reduce(DataFrame.union, map(evaluate_model, models)))
        log_losses = dict(metrics_df.select("model_name", "log_loss").collect())
        best_name = min(models, key=lambda name: log_losses[name] or 0.0)
        warehouse.replace("fraud_model_in_service", models[best_name].to_table(spark))
        return warehouse.replace(
            "release_metrics",
            metrics_df.withColumn("in_service", F.col("model_name") == best_name),
        )


def compare_anomaly_models(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    refined: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the deployed and refined anomaly models on cluster quality and the alerts that would change.

    `refined` identifies a saved model, as in `DataFolder`. If omitted, `refine_anomaly_model` fits and saves one first.
    """
    if refined is None:
        warehouse = warehouse or Warehouse.temporary(spark)
        training.refine_anomaly_model(spark, data_dir, warehouse)
        refined = warehouse.path("refined_anomaly_model")
    folders = {
        "deployed": data_dir,
        "refined": DataFolder(str(data_dir), anomaly_model=refined),
    }
    models = {
        name: inputs.anomaly_model(spark, folder) for name, folder in folders.items()
    }
    with scratch_scope(spark):
        return compare_clusterings(
            with_model_inputs(
                with_features(_load_merged_transactions(spark, data_dir))
            ),
            models,
            rules,
        )


def _load_merged_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return preview_merge(
        inputs.read_history(spark, data_dir),
        read_table(spark, data_dir, "transaction_feed"),
    )
