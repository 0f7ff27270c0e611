"""Alert generation from threshold settings, and alert outcomes from analyst reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import hours_between, utc_month
from tillwatch.functions.outcomes import (
    CONFIRMED,
    DISMISSED,
    has_id,
    is_labeled,
    verdict_label,
)
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.operators.ranking import exact_quantile
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.scratch import materialize

# Threshold settings are entered manually and broadcast to every task, so their count is capped.
MAX_SETTINGS = 100_000


def filter_unreviewed(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return alerts with no matching review. Alerts without a transaction ID are always unreviewed."""
    reviewed_ids = reviews.filter(has_id()).select("transaction_id").distinct()
    return lookup_join(alerts, reviewed_ids, ["transaction_id"], "left_anti")


def of_last_review(column: str) -> Column:
    """Return an aggregate that takes `column` from the latest review, breaking ties by highest review_id."""
    return F.max_by(column, F.struct("reviewed_at", "review_id")).alias(column)


def with_reviews(df: DataFrame, reviews: DataFrame, *aggregates: Column) -> DataFrame:
    """Left join review aggregates on transaction ID, preserving the row count. Unreviewed rows get nulls."""
    return lookup_join(
        df,
        reviews.filter(has_id()).groupBy("transaction_id").agg(*aggregates),
        ["transaction_id"],
    )


def with_reviewed_label(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `label` from the latest review's verdict if conclusive (marked by `from_review`), else from fraud_flag."""
    label_cols = {
        "label": F.coalesce(verdict_label(), F.when(is_labeled(), F.col("fraud_flag"))),
        "from_review": verdict_label().isNotNull(),
    }
    return (
        with_reviews(df, reviews, of_last_review("verdict"))
        .withColumns(label_cols)
        .drop("verdict")
    )


def review_outcomes(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviewed, confirmed and dismissed alerts per month and risk bucket, with median hours to first review."""
    keys = ["month", "risk_bucket"]
    outcomes = materialize(
        with_reviews(
            alerts,
            reviews,
            of_last_review("verdict"),
            F.min("reviewed_at").alias("first_review"),
        ).select(
            utc_month("timestamp").alias("month"),
            "risk_bucket",
            "verdict",
            "first_review",
            hours_between("timestamp", "first_review").alias("hours"),
        )
    )
    confirmed, dismissed = (
        F.count_if(F.col("verdict") == verdict) for verdict in (CONFIRMED, DISMISSED)
    )
    counts = outcomes.groupBy(*keys).agg(
        F.count("*").alias("alerts"),
        F.count("first_review").alias("reviewed"),
        confirmed.alias("confirmed"),
        dismissed.alias("dismissed"),
        F.try_divide(confirmed, confirmed + dismissed).alias("confirm_rate"),
    )
    return lookup_join(
        counts, exact_quantile(outcomes, "median_hours", "hours", 0.5, keys), keys
    )


def filter_alerts_by_settings(
    scored: DataFrame, settings: DataFrame, defaults: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return rows that trigger the thresholds in effect at their timestamp, adding `setting_id` and the thresholds.

    Precedence is the latest store-level setting, then the latest chain-wide setting (null store), then `defaults`.
    """
    if settings.count() > MAX_SETTINGS:
        raise ValueError(f"found more than {MAX_SETTINGS} threshold settings")
    setting = F.struct(
        "valid_from", "setting_id", "fraud_prob_limit", "anomaly_score_limit"
    )
    history_desc = F.sort_array(F.collect_list(setting), asc=False)
    store = F.col("store_location")
    store_settings = (
        settings.filter(store.isNotNull())
        .groupBy(store)
        .agg(history_desc.alias("_own"))
    )
    chain_settings = settings.filter(store.isNull()).agg(history_desc).scalar()

    def get_effective_setting(history_col: str) -> Column:
        return F.get(
            F.filter(
                history_col, lambda entry: entry["valid_from"] <= F.col("timestamp")
            ),
            0,
        )

    threshold_cols = {
        "setting_id": F.col("_setting.setting_id"),
        "fraud_prob_limit": F.coalesce(
            "_setting.fraud_prob_limit", F.lit(defaults.fraud_prob_limit)
        ),
        "anomaly_score_limit": F.coalesce(
            "_setting.anomaly_score_limit", F.lit(defaults.anomaly_score_limit)
        ),
    }
    return (
        scored.join(F.broadcast(store_settings), "store_location", "left")
        .withColumn("_chain_wide", chain_settings)
        .withColumn(
            "_setting",
            F.coalesce(
                get_effective_setting("_own"), get_effective_setting("_chain_wide")
            ),
        )
        .withColumns(threshold_cols)
        .filter("fraud_prob >= fraud_prob_limit OR anomaly_score > anomaly_score_limit")
        .drop("_own", "_chain_wide", "_setting")
    )
