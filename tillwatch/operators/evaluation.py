"""Evaluation of scores, risk labels and thresholds against ground-truth fraud labels."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.functions.outcomes import fraud_rate, is_fraud, is_labeled, is_legitimate
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.operators import anomalies
from tillwatch.operators.ranking import SKETCH_ACCURACY, with_running_total
from tillwatch.sizing import materialize_groups, estimate_task_count
from tillwatch.sources.scratch import materialize

PROB_PERCENTS = tuple(range(10, 100, 10))
SCORE_LIMITS = (2, 3, 4, 5, 6)

# Clamp probabilities this far from 0 and 1 so that one confident misprediction can't make the log loss infinite.
_PROB_EPSILON = 1e-15

# Number of quantiles that summarize each class. Keeps the AUC error below 0.001, including sketch error.
_AUC_QUANTILES = 2_000


def log_loss(fraud_prob: Column, is_positive: Column) -> Column:
    """Return the negative log of the probability assigned to the true class."""
    clamped = F.least(
        F.greatest(fraud_prob, F.lit(_PROB_EPSILON)), F.lit(1 - _PROB_EPSILON)
    )
    return -F.log(F.when(is_positive, clamped).otherwise(1 - clamped))


def classifier_metrics(
    scored: DataFrame, keys: Sequence[str] = (), rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute classification metrics for `fraud_prob` on each group's labeled rows; null where a denominator is 0.

    The ROC AUC is exact, computed as a rank sum over the distinct probabilities with ties counting half.
    """
    positives = F.col("_frauds")
    negatives = F.col("_others")
    prob = F.col("fraud_prob")
    class_counts = F.count_if(is_fraud()).alias("_frauds"), F.count_if(
        is_legitimate()
    ).alias("_others")
    labeled = scored.filter(is_labeled()).select(
        *dict.fromkeys([*keys, "fraud_prob", "fraud_flag"])
    )
    counts_by_prob = materialize_groups(
        labeled, lambda df: df.groupBy(*keys, prob).agg(*class_counts)
    )
    ranked = with_running_total(
        counts_by_prob,
        "_others_so_far",
        negatives,
        ["fraud_prob"],
        keys,
        estimate_task_count(counts_by_prob),
    )

    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    total_rows = total_positives + total_negatives
    true_positives, false_positives = (
        F.sum(F.when(rules.predicts_fraud(), count).otherwise(0))
        for count in (positives, negatives)
    )
    total_loss = F.sum(
        positives * log_loss(prob, F.lit(True))
        + negatives * log_loss(prob, F.lit(False))
    )
    concordant_pairs = F.sum(positives * (F.col("_others_so_far") - negatives / 2))
    return ranked.groupBy(*keys).agg(
        F.zeroifnull(total_rows).alias("labeled_rows"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, total_positives).alias("recall"),
        F.try_divide(
            true_positives + total_negatives - false_positives, total_rows
        ).alias("accuracy"),
        F.try_divide(
            2 * true_positives, true_positives + false_positives + total_positives
        ).alias("f1_score"),
        F.try_divide(total_loss, total_rows).alias("log_loss"),
        F.try_divide(
            concordant_pairs, total_positives.cast("double") * total_negatives
        ).alias("roc_auc"),
    )


def approximate_auc(scored: DataFrame, key: str) -> DataFrame:
    """Estimate each group's ROC AUC to within 0.001 from per-class quantile sketches, in one pass with no full sort."""
    levels = constant_array(
        [(i + 0.5) / _AUC_QUANTILES for i in range(_AUC_QUANTILES)], "double"
    )
    quantiles = (
        scored.filter(is_labeled())
        .groupBy(key, "fraud_flag")
        .agg(
            F.count("*").alias("_rows"),
            F.percentile_approx("fraud_prob", levels, SKETCH_ACCURACY).alias("_probs"),
        )
        .select(key, "fraud_flag", "_rows", F.explode("_probs").alias("_prob"))
    )
    negatives = F.count_if(is_legitimate())
    negatives_below = (
        negatives.over(Window.partitionBy(key).orderBy("_prob"))
        - negatives.over(Window.partitionBy(key, "_prob")) / 2
    )
    total_pairs = F.count_if(is_fraud()) * negatives
    return (
        quantiles.withColumn("_beaten", negatives_below)
        .groupBy(key)
        .agg(
            F.max(F.when(is_fraud(), F.col("_rows")).otherwise(0)).alias("frauds"),
            F.max(F.when(is_legitimate(), F.col("_rows")).otherwise(0)).alias(
                "non_frauds"
            ),
            F.try_divide(
                F.sum(F.when(is_fraud(), F.col("_beaten"))), total_pairs
            ).alias("roc_auc"),
        )
    )


def calibration(scored: DataFrame, num_bands: int) -> DataFrame:
    """Compare predicted and observed fraud in equal-width probability bands, omitting bands with no labeled rows.

    `excess_sigmas` is the z-score of the observed fraud count relative to the predicted count.
    """
    prob, band = F.col("fraud_prob"), F.col("band")
    return (
        scored.filter(is_labeled())
        .withColumn(
            "band", F.least(F.floor(prob * num_bands), F.lit(num_bands - 1)).cast("int")
        )
        .groupBy(band)
        .agg(
            (band / num_bands).alias("band_start"),
            ((band + 1) / num_bands).alias("band_end"),
            F.count("*").alias("labeled"),
            F.count_if(is_fraud()).alias("frauds"),
            F.avg(prob).alias("avg_fraud_prob"),
            fraud_rate().alias("fraud_rate"),
            F.try_divide(
                F.sum(F.col("fraud_flag") - prob), F.sqrt(F.sum(prob * (1 - prob)))
            ).alias("excess_sigmas"),
        )
    )


def fraud_by_label(scored: DataFrame) -> DataFrame:
    """Summarize known fraud by hybrid risk label and risk bucket (at most five combinations)."""
    group_stats = scored.groupBy("hybrid_risk_label", "risk_bucket").agg(
        F.count("*").alias("transactions"),
        F.count_if(is_labeled()).alias("labeled"),
        F.count_if(is_fraud()).alias("frauds"),
        fraud_rate().alias("fraud_rate"),
    )
    return group_stats.withColumn(
        "share_of_frauds",
        F.try_divide("frauds", F.sum("frauds").over(Window.partitionBy())),
    )


def sweep_thresholds(
    scored: DataFrame,
    prob_percents: Sequence[int] = PROB_PERCENTS,
    score_limits: Sequence[int] = SCORE_LIMITS,
) -> DataFrame:
    """Compute alert volume, precision and recall for each pair of thresholds.

    Rows are pre-aggregated by the highest thresholds they trigger, so only a few counts are expanded across the pairs.
    """
    counts = scored.groupBy(
        F.array_max(
            F.array(*[F.when(F.col("fraud_prob") >= p / 100, p) for p in prob_percents])
        ).alias("_percent"),
        F.array_max(
            F.array(*[F.when(F.col("anomaly_score") > s, s) for s in score_limits])
        ).alias("_score"),
    ).agg(
        F.count("*").alias("_rows"),
        F.count_if(is_fraud()).alias("_frauds"),
        F.count_if(is_legitimate()).alias("_others"),
    )
    # Append an all-null row so that every threshold pair appears in the result even if the input is empty.
    counts = counts.unionByName(
        scored.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    threshold_pairs = constant_array(
        [
            {"prob_percent": p, "score_limit": s}
            for p, s in product(prob_percents, score_limits)
        ],
        "struct<prob_percent: int, score_limit: int>",
    )
    is_alert = (F.col("_percent") >= F.col("prob_percent")) | (
        F.col("_score") >= F.col("score_limit")
    )
    alerts, true_positives, false_positives = (
        F.sum(F.when(is_alert, F.col(count_col)).otherwise(0))
        for count_col in ("_rows", "_frauds", "_others")
    )
    return (
        counts.select("*", F.inline(threshold_pairs))
        .groupBy("prob_percent", "score_limit")
        .agg(
            alerts.alias("alerts"),
            true_positives.alias("true_alerts"),
            false_positives.alias("false_alerts"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "alert_precision"
            ),
            F.try_divide(true_positives, F.sum("_frauds")).alias("alert_recall"),
        )
    )


def compare_cutoffs(
    scored: DataFrame,
    contamination: float = anomalies.CONTAMINATION,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare anomaly score cutoffs by rows flagged and by frauds detected that the classifier misses."""
    scores = materialize(
        scored.select("centroid_id", "anomaly_score", "fraud_prob", "fraud_flag")
    )
    normalized = anomalies.with_normalized_distance(scores)
    cutoffs = [
        (
            f"fixed_{rules.anomalous_score:g}",
            "anomaly_score",
            F.lit(float(rules.anomalous_score)),
        ),
        (
            f"fixed_{rules.anomaly_score_limit:g}",
            "anomaly_score",
            F.lit(float(rules.anomaly_score_limit)),
        ),
        ("three_sigma", "anomaly_score", anomalies.sigma_threshold(scores)),
        (
            "contamination",
            "normalized_distance",
            anomalies.contamination_threshold(normalized, contamination),
        ),
    ]

    def build_cutoff_metrics(name: str, score_col: str, threshold: Column) -> Column:
        is_flagged = F.col(score_col) > threshold
        return F.struct(
            F.lit(name).alias("cutoff"),
            threshold.alias("threshold"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & is_fraud()).alias("frauds"),
            F.count_if(is_flagged & is_fraud() & ~rules.predicts_fraud()).alias(
                "added_frauds"
            ),
        )

    metrics = normalized.agg(
        F.array(*[build_cutoff_metrics(*cutoff) for cutoff in cutoffs]).alias(
            "outcomes"
        )
    )
    return metrics.select(F.inline("outcomes"))
