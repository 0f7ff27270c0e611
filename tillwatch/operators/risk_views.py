"""Risk summaries of scored transactions by store, time period and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from tillwatch.functions.amounts import mean_amount
from tillwatch.functions.dates import utc_day, utc_month
from tillwatch.functions.literals import constant_array
from tillwatch.functions.outcomes import (
    fraud_rate,
    is_fraud,
    is_labeled,
    return_indicator,
    was_returned,
)
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.functions.statistics import share_where
from tillwatch.operators.anomalies import sigma_threshold
from tillwatch.operators.ranking import (
    SKETCH_ACCURACY,
    exact_quantile,
    with_descending_rank,
)
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import build_schema
from tillwatch.sources.scratch import materialize
from tillwatch.sources.small_tables import create_small_dataframe

PERCENTILES = (50, 90, 95, 99)
STORE_AND_CATEGORY = ["store_location", "product_category"]


def store_totals(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate counts and score sums by store and category. The results are additive across batches."""
    return scored.groupBy(*STORE_AND_CATEGORY).agg(
        F.count("*").alias("transactions"),
        F.count_if(was_returned()).alias("returns"),
        F.count("fraud_prob").alias("scored_txns"),
        F.sum("fraud_prob").alias("total_fraud_prob"),
        F.sum("anomaly_score").alias("total_anomaly_score"),
        F.count_if(rules.is_flagged()).alias("flagged_txns"),
    )


def with_store_means(totals: DataFrame) -> DataFrame:
    """Add the return rate and mean scores to `store_totals`. Unscored rows are excluded from the means."""
    return totals.withColumns(
        {
            "return_rate": F.try_divide("returns", "transactions"),
            "avg_fraud_prob": F.try_divide("total_fraud_prob", "scored_txns"),
            "avg_anomaly_score": F.try_divide("total_anomaly_score", "scored_txns"),
        }
    )


def rank_stores(totals: DataFrame) -> DataFrame:
    """Return metrics per store and category from `store_totals`, sorted by descending risk."""
    metric_cols = (
        "transactions",
        "returns",
        "return_rate",
        "avg_fraud_prob",
        "avg_anomaly_score",
        "flagged_txns",
    )
    ranked = with_store_means(totals).orderBy(
        F.desc("avg_fraud_prob"), F.desc("avg_anomaly_score")
    )
    return ranked.select(*STORE_AND_CATEGORY, *metric_cols)


def product_totals(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate counts and scores by product. The results can be merged across batches."""
    return (
        scored.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("fraud_prob").alias("total_fraud_prob"),
            F.max("anomaly_score").alias("max_anomaly_score"),
            F.count_if(rules.is_flagged()).alias("flagged_txns"),
        )
    )


def rank_products(totals: DataFrame) -> DataFrame:
    """Compute product scores from materialized totals and rank products by their share of flagged transactions."""
    products = totals.select(
        "product_id",
        "transactions",
        (F.col("total_fraud_prob") / F.col("transactions")).alias("avg_fraud_prob"),
        "max_anomaly_score",
        "flagged_txns",
        (F.col("flagged_txns") / F.col("transactions")).alias("flagged_share"),
    )
    return with_descending_rank(products, "risk_rank", "flagged_share")


def return_hotspots(
    scored: DataFrame, top_n: int, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Find each store's `top_n` products by number of returns that raise an alert."""
    is_suspicious = F.col("_is_suspicious")
    store_window = Window.partitionBy("store_location").orderBy(
        F.desc("suspicious_returns"), "product_id"
    )
    counts = (
        scored.filter(
            was_returned()
            & F.col("product_id").isNotNull()
            & F.col("store_location").isNotNull()
        )
        .withColumn("_is_suspicious", rules.is_alert())
        .groupBy("store_location", "product_id")
        .agg(
            F.count("*").alias("returns"),
            F.count_if(is_suspicious).alias("suspicious_returns"),
            F.max(F.when(is_suspicious, F.col("fraud_prob"))).alias("max_fraud_prob"),
            F.min(F.when(is_suspicious, F.col("timestamp"))).alias("first_seen"),
            F.max(F.when(is_suspicious, F.col("timestamp"))).alias("last_seen"),
        )
        .filter(F.col("suspicious_returns") > 0)
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a store's products.
    ranked = counts.select(
        "store_location",
        F.row_number().over(store_window).alias("store_rank"),
        *counts.columns[1:],
    )
    return ranked.filter(F.col("store_rank") <= top_n)


def buckets_by_day(scored: DataFrame) -> DataFrame:
    """Count transactions by day and risk bucket, with their share of the daily total and a rolling seven-day sum."""
    counts = (
        scored.filter(F.col("timestamp").isNotNull())
        .groupBy(utc_day("timestamp").alias("date"), "risk_bucket")
        .agg(F.count("*").alias("transactions"))
    )
    window_7d = (
        Window.partitionBy("risk_bucket")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return counts.withColumns(
        {
            "share_of_day": F.col("transactions")
            / F.sum("transactions").over(Window.partitionBy("date")),
            "transactions_7d": F.sum("transactions").over(window_7d),
        }
    )


def scores_by_month(scored: DataFrame) -> DataFrame:
    """Aggregate scores and the known fraud rate by month and category, with the prior month's mean fraud probability."""
    keys = ["month", "product_category"]
    scores = materialize(
        scored.filter(F.col("timestamp").isNotNull())
        .withColumn("month", utc_month("timestamp"))
        .select(*keys, "fraud_prob", "anomaly_score", "fraud_flag")
    )
    monthly_stats = scores.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        F.avg("fraud_prob").alias("avg_fraud_prob"),
        fraud_rate().alias("fraud_rate"),
    )
    month_index = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("product_category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return lookup_join(
        monthly_stats,
        exact_quantile(scores, "median_anomaly_score", "anomaly_score", 0.5, keys),
        keys,
    ).select(
        *keys,
        "transactions",
        "avg_fraud_prob",
        "median_anomaly_score",
        "fraud_rate",
        F.max("avg_fraud_prob")
        .over(previous_month_window)
        .alias("previous_avg_fraud_prob"),
    )


def score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of both scores per store in a single pass, using a mergeable sketch."""
    score_cols = ["fraud_prob", "anomaly_score"]
    fractions = [percentile / 100 for percentile in percentiles]
    store_quantiles = scored.groupBy("store_location").agg(
        F.count("*").alias("transactions"),
        *[
            F.percentile_approx(score_col, fractions, SKETCH_ACCURACY).alias(score_col)
            for score_col in score_cols
        ],
    )
    exploded = store_quantiles.select(
        "*",
        F.posexplode(constant_array(percentiles, "int")).alias("_index", "percentile"),
    )
    quantile_cols = [
        F.col(score_col)[F.col("_index")].alias(score_col) for score_col in score_cols
    ]
    return exploded.select(
        "store_location", "percentile", "transactions", *quantile_cols
    )


def describe_clusters(
    scored: DataFrame, centroid_ids: Sequence[int], rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the size, scores and outcomes of each cluster, including empty clusters."""
    cluster_stats = scored.groupBy("centroid_id").agg(
        F.count("*").alias("transactions"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        mean_amount().alias("avg_amount"),
        F.avg(return_indicator()).alias("return_share"),
        share_where(rules.is_anomalous()).alias("anomaly_share"),
        fraud_rate().alias("fraud_rate"),
    )
    clusters = create_small_dataframe(
        scored.sparkSession, zip(centroid_ids), build_schema(centroid_id=LongType())
    )
    return clusters.join(cluster_stats, "centroid_id", "left").fillna(
        {"transactions": 0}
    )


def count_quadrants(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Count rows and known frauds in the quadrants defined by the classification and three-sigma anomaly thresholds."""
    scores = materialize(scored.select("fraud_prob", "anomaly_score", "fraud_flag"))
    threshold = sigma_threshold(scores)
    counts = scores.groupBy(
        rules.predicts_fraud().alias("high_fraud_prob"),
        F.coalesce(F.col("anomaly_score") > threshold, F.lit(False)).alias(
            "high_anomaly_score"
        ),
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(~is_labeled()).alias("unlabeled"),
    )
    quadrants = create_small_dataframe(
        scored.sparkSession,
        [(False, False), (False, True), (True, False), (True, True)],
        build_schema(high_fraud_prob=BooleanType(), high_anomaly_score=BooleanType()),
    )
    return (
        quadrants.join(counts, quadrants.columns, "left")
        .fillna(0)
        .withColumn("threshold", threshold)
    )
