"""Hyperparameter tuning and out-of-sample model evaluation.

Materialise the input features first, as they are scanned repeatedly.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType

from tillwatch.concurrency import map_concurrently
from tillwatch.functions.dates import utc_month
from tillwatch.functions.outcomes import is_fraud, is_labeled
from tillwatch.models.anomaly import ANOMALY_CATEGORICAL_INPUTS, ANOMALY_NUMERIC_INPUTS
from tillwatch.models.encoding import Encoding
from tillwatch.models.fraud import FraudModel
from tillwatch.models.kmeans import fit_clusterings
from tillwatch.models.logistic import fit_fraud_model, fit_fraud_models
from tillwatch.operators.evaluation import classifier_metrics, log_loss
from tillwatch.schemas import build_schema
from tillwatch.sources.small_tables import collect_at_most, create_small_dataframe

STRENGTHS = (0.1, 0.01, 0.001, 0.0001)
CLUSTER_COUNTS = (2, 3, 4, 5, 6, 7, 8)

# One in this many transaction IDs is assigned to the holdout set.
HOLDOUT_FOLDS = 5

_MAX_MONTHS = 12 * 10_000

_STRENGTH_RESULT_SCHEMA = build_schema(
    candidate=IntegerType(),
    strength=DoubleType(),
    train_rows=LongType(),
    holdout_rows=LongType(),
    train_log_loss=DoubleType(),
    holdout_log_loss=DoubleType(),
    chosen=BooleanType(),
)
_BACKTEST_MONTH_SCHEMA = build_schema(
    month=DateType(),
    train_rows=LongType(),
    test_rows=LongType(),
    test_frauds=LongType(),
)
_BACKTEST_RESULT_SCHEMA = build_schema(
    _BACKTEST_MONTH_SCHEMA, log_loss=DoubleType(), roc_auc=DoubleType()
)
_CLUSTER_COUNT_RESULT_SCHEMA = build_schema(
    num_clusters=IntegerType(),
    total_rows=LongType(),
    total_variance=DoubleType(),
    mean_squared_distance=DoubleType(),
    explained_share=DoubleType(),
    smallest_cluster=LongType(),
    largest_cluster=LongType(),
)


def is_held_out() -> Column:
    """Flag holdout rows by a hash of the transaction ID, so the split is deterministic and keeps duplicates together.

    Rows with a null ID are used for training.
    """
    id_hash = F.conv(F.substring(F.md5("transaction_id"), 1, 8), 16, 10).cast("long")
    return (id_hash % HOLDOUT_FOLDS).eqNullSafe(0)


def compare_strengths(
    features_df: DataFrame, strengths: Sequence[float] = STRENGTHS
) -> tuple[FraudModel, DataFrame]:
    """Return the classifier with the lowest log loss on the `held_out` rows, and the metrics for all candidates."""
    held_out = F.col("held_out")
    models = fit_fraud_models(features_df.filter(~held_out), strengths)
    scored_df = features_df.filter(is_labeled())
    loss_exprs = []
    for index, model in enumerate(models):
        scored_df = model.score(scored_df, f"_prob_{index}")
        loss = log_loss(F.col(f"_prob_{index}"), is_fraud())
        loss_exprs.append(
            F.struct(
                F.avg(F.when(~held_out, loss)),
                F.avg(F.when(held_out, loss)).alias("holdout"),
            )
        )
    train_count, holdout_count, *losses = scored_df.agg(
        F.count_if(~held_out), F.count_if(held_out), *loss_exprs
    ).first()

    best_index = min(range(len(models)), key=lambda index: losses[index].holdout or 0.0)
    records = [
        (
            index + 1,
            strength,
            train_count,
            holdout_count,
            *losses[index],
            index == best_index,
        )
        for index, strength in enumerate(strengths)
    ]
    return models[best_index], create_small_dataframe(
        features_df.sparkSession, records, _STRENGTH_RESULT_SCHEMA
    )


def backtest(features_df: DataFrame, strength: float) -> DataFrame:
    """Compute each month's log loss and ROC AUC using a classifier trained on all prior months."""
    spark = features_df.sparkSession
    month = F.col("month")
    labeled_df = features_df.filter(
        is_labeled() & F.col("timestamp").isNotNull()
    ).withColumn("month", utc_month("timestamp"))
    test_months = _testable_months(labeled_df)
    if not test_months:
        return create_small_dataframe(spark, [], _BACKTEST_RESULT_SCHEMA)

    def fit_and_predict(test_month: date) -> DataFrame:
        model = fit_fraud_model(
            labeled_df.filter(month < test_month), strength=strength
        )
        return model.score(labeled_df.filter(month == test_month))

    predictions_df = reduce(
        DataFrame.union,
        map_concurrently(spark, fit_and_predict, [record[0] for record in test_months]),
    )
    metrics_df = classifier_metrics(predictions_df, ["month"])
    return (
        create_small_dataframe(spark, test_months, _BACKTEST_MONTH_SCHEMA)
        .join(metrics_df, "month")
        .select(_BACKTEST_RESULT_SCHEMA.names)
    )


def _testable_months(labeled_df: DataFrame) -> list[tuple[date, int, int, int]]:
    """Return (month, train_rows, test_rows, test_frauds) for each month whose prior data contains both classes."""
    monthly_counts_df = labeled_df.groupBy("month").agg(
        F.count("*"), F.count_if(is_fraud())
    )
    test_months = []
    prior_row_count = 0
    prior_fraud_count = 0
    for month, row_count, fraud_count in sorted(
        collect_at_most(monthly_counts_df, _MAX_MONTHS, "months")
    ):
        if 0 < prior_fraud_count < prior_row_count:
            test_months.append((month, prior_row_count, row_count, fraud_count))
        prior_row_count += row_count
        prior_fraud_count += fraud_count
    return test_months


def compare_cluster_counts(
    features_df: DataFrame, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Compute the explained variance and the smallest and largest cluster sizes for each cluster count."""
    encoding = Encoding.fit(
        features_df, ANOMALY_NUMERIC_INPUTS, ANOMALY_CATEGORICAL_INPUTS
    )
    fits = fit_clusterings(features_df, encoding, cluster_counts)
    row_count = int(fits[0].members.sum())
    total_cost = fits[0].cost_of_one_cluster
    records = [
        (
            num_clusters,
            row_count,
            total_cost / row_count if row_count else None,
            fit.cost / row_count if row_count else None,
            1 - fit.cost / total_cost if total_cost else None,
            fit.members.min(),
            fit.members.max(),
        )
        for num_clusters, fit in zip(cluster_counts, fits)
    ]
    return create_small_dataframe(
        features_df.sparkSession, records, _CLUSTER_COUNT_RESULT_SCHEMA
    )
