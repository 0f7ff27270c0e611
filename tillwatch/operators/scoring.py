"""Score feature rows with the fraud and anomaly models and combine the results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import has_id, return_indicator
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules, class_probabilities
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.fraud import FraudModel
from tillwatch.schemas import HYBRID_TABLE_COLUMNS, TRANSACTION_COLUMNS, WINDOW_FEATURES
from tillwatch.sources.scratch import materialize

# IDs with more rows than this are treated as skewed, and their join output is distributed across all tasks.
_MIN_SKEWED_ID_ROWS = 8


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Add `is_return`, the only model input not stored in the feature table."""
    return (
        features
        if "is_return" in features.columns
        else features.withColumn("is_return", return_indicator())
    )


def with_fraud_prob(
    features: DataFrame, model: FraudModel, output_col: str = "fraud_prob"
) -> DataFrame:
    return model.score(with_model_inputs(features), output_col)


def with_anomaly_score(
    features: DataFrame, model: AnomalyModel, all_distances: bool = False
) -> DataFrame:
    return model.score(with_model_inputs(features), all_distances)


def anomaly_table(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Build the anomaly score table, including the distances to all centroids."""
    return with_anomaly_score(
        features.select(*TRANSACTION_COLUMNS, *WINDOW_FEATURES),
        model,
        all_distances=True,
    )


def _prediction_columns(rules: RiskRules) -> dict[str, Column]:
    return {
        "predicted_fraud_flag": F.when(
            F.isnotnull("fraud_prob"), rules.predicts_fraud().cast("int")
        ),
        "predicted_fraud_flag_probs": class_probabilities(),
    }


def with_prediction(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add the predicted class and both class probabilities. They are null when `fraud_prob` is null."""
    return scored.withColumns(_prediction_columns(rules))


def with_risk(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add the prediction, the hybrid label and the risk bucket to rows that have both scores."""
    return scored.withColumns(
        {
            **_prediction_columns(rules),
            "hybrid_risk_label": rules.label(),
            "risk_bucket": rules.bucket(),
        }
    )


@dataclass(frozen=True)
class RiskScorer:
    """Applies the fraud and anomaly models and combines their scores using the risk rules."""

    fraud_model: FraudModel
    anomaly_model: AnomalyModel
    rules: RiskRules = DEFAULT_RULES

    def score(self, features: DataFrame) -> DataFrame:
        """Score and label each row independently. This is a projection, with no join or shuffle."""
        scored = with_anomaly_score(
            with_fraud_prob(features, self.fraud_model), self.anomaly_model
        )
        return with_risk(scored, self.rules)


def join_scores_by_id(
    features: DataFrame,
    predictions: DataFrame,
    anomaly_scores: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the hybrid table by joining separately stored scores on transaction ID.

    Rows with no ID or no match get null scores and are treated as normal. Duplicate IDs fan out to
    every combination of their rows, so use `RiskScorer.score` when IDs are not unique.
    """
    join_key = ["transaction_id"]
    # Rows without an ID never match and would all be shuffled to a single task.
    with_id, without_id = features.filter(has_id()), features.filter(~has_id())
    probabilities = predictions.select(*join_key, "fraud_prob")
    scores = anomaly_scores.select(*join_key, "anomaly_score")
    skewed_ids = materialize(
        with_id.groupBy(join_key)
        .count()
        .filter(F.col("count") > _MIN_SKEWED_ID_ROWS)
        .select(join_key)
    )
    parts = [without_id]
    if not skewed_ids.isEmpty():
        parts.append(
            _join_skewed_ids(
                *(
                    df.join(skewed_ids, join_key)
                    for df in (with_id, probabilities, scores)
                )
            )
        )
        with_id = with_id.join(skewed_ids, join_key, "left_anti")
    combined = with_id.join(probabilities, join_key, "left").join(
        scores, join_key, "left"
    )
    for part in parts:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return with_risk(combined, rules).select(*HYBRID_TABLE_COLUMNS)


def _join_skewed_ids(
    features: DataFrame, probabilities: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join scores for IDs that fan out to millions of rows. Spark would otherwise use one task, as the input is tiny."""

    def collect_sorted(df: DataFrame, column: str) -> DataFrame:
        # Sort the array: round-robin repartitioning is only safe after executor loss if recomputation is deterministic.
        return df.groupBy("transaction_id").agg(
            F.sort_array(F.collect_list(F.struct(column)))[column].alias(column)
        )

    return (
        features.join(
            collect_sorted(probabilities, "fraud_prob"), "transaction_id", "left"
        )
        .join(collect_sorted(scores, "anomaly_score"), "transaction_id", "left")
        .withColumn("fraud_prob", F.explode_outer("fraud_prob"))
        .repartition(
            int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .withColumn("anomaly_score", F.explode_outer("anomaly_score"))
    )
