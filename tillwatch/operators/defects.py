"""Product defect detection: daily spikes in damaged returns, which often coincide with a price cut.

Transactions are first aggregated to one row per product and day, so each product's window partition
is bounded by the number of days, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.amounts import to_cents, mean_from_cents
from tillwatch.functions.dates import utc_day
from tillwatch.functions.outcomes import was_damaged
from tillwatch.functions.statistics import OUTLIER_SIGMAS, sigma_limit_of_counts
from tillwatch.sources.scratch import materialize

PRIOR_DAYS = 30

_PRODUCT_DAY_KEYS = ["product_id", "date"]


def _daily_totals(transactions: DataFrame) -> DataFrame:
    totals = transactions.groupBy("product_id", utc_day("timestamp").alias("date")).agg(
        F.count_if(was_damaged()).alias("damaged_returns"),
        F.count("*").alias("total_txns"),
        F.sum(to_cents()).alias("_cents"),
        F.count("transaction_amount").alias("_amounts"),
    )
    return totals.withColumn(
        "avg_price", mean_from_cents(F.col("_cents"), F.col("_amounts"))
    )


def _non_null_daily_totals(transactions: DataFrame) -> DataFrame:
    return _daily_totals(
        transactions.filter(
            F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
        )
    )


def _daily_totals_with_limit(transactions: DataFrame, sigmas: float) -> DataFrame:
    threshold = sigma_limit_of_counts(
        "damaged_returns", sigmas, Window.partitionBy("product_id")
    )
    return _non_null_daily_totals(transactions).withColumn("damaged_limit", threshold)


def _is_spike() -> Column:
    return F.col("damaged_returns") > F.col("damaged_limit")


def daily_series(transactions: DataFrame) -> DataFrame:
    """Aggregate damaged returns, mean price and transaction count per product and UTC day, keeping null keys."""
    return _daily_totals(transactions).select(
        *_PRODUCT_DAY_KEYS, "damaged_returns", "avg_price", "total_txns"
    )


def worst_product_series(transactions: DataFrame) -> DataFrame:
    """Return the daily series of the product with the most damaged returns in one day, breaking ties by lowest ID."""
    daily_totals = _daily_totals(transactions.filter(F.col("product_id").isNotNull()))
    worst_product = (
        daily_totals.orderBy(F.desc("damaged_returns"), "product_id")
        .limit(1)
        .select("product_id")
    )
    return daily_series(
        transactions.filter(F.col("product_id") == worst_product.scalar())
    ).orderBy("date")


def damaged_limits(
    transactions: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return each product's outlier threshold for daily damaged returns; null with fewer than two days."""
    threshold = sigma_limit_of_counts("damaged_returns", sigmas)
    return (
        _non_null_daily_totals(transactions)
        .groupBy("product_id")
        .agg(threshold.alias("damaged_limit"))
    )


def flagged_days(transactions: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Return the days on which a product's damaged returns spike while its price is below its mean daily price."""
    product_window = Window.partitionBy("product_id")
    # Cap at the maximum so that rounding error can't push the mean of a constant price above that price.
    baseline_price = F.least(
        F.avg("avg_price").over(product_window), F.max("avg_price").over(product_window)
    )
    return (
        _daily_totals_with_limit(transactions, sigmas)
        .withColumn("usual_price", baseline_price)
        .filter(_is_spike() & (F.col("avg_price") < F.col("usual_price")))
        .select(
            *_PRODUCT_DAY_KEYS,
            "damaged_returns",
            "avg_price",
            "damaged_limit",
            "usual_price"
        )
    )


def find_spike_episodes(
    transactions: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Group each product's consecutive days of damaged-return spikes into episodes and count the affected stores."""
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    episode_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("product_id").orderBy("date"))
    )
    spike_days = materialize(
        _daily_totals_with_limit(transactions, sigmas)
        .filter(_is_spike())
        .withColumn("_episode", episode_key)
    )
    episode_totals = spike_days.groupBy("product_id", "_episode").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("total_txns").alias("total_txns"),
        F.sum("damaged_returns").alias("damaged_returns"),
        mean_from_cents(F.sum("_cents"), F.sum("_amounts")).alias("avg_price"),
    )
    store_counts = (
        transactions.filter(was_damaged())
        .select("product_id", utc_day("timestamp").alias("date"), "store_location")
        .distinct()
        .join(spike_days, _PRODUCT_DAY_KEYS)
        .groupBy("product_id", "_episode")
        .agg(F.count_distinct("store_location").alias("stores"))
    )
    return episode_totals.join(store_counts, ["product_id", "_episode"]).select(
        "product_id",
        "first_date",
        "last_date",
        "total_txns",
        "damaged_returns",
        "stores",
        "avg_price",
    )


def largest_spikes(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by peak daily damaged returns, comparing that day's price to the prior 30 days."""
    product_window = Window.partitionBy("product_id")
    lookback_window = product_window.orderBy(F.unix_date("date")).rangeBetween(
        -PRIOR_DAYS, -1
    )
    prior_avg_price = mean_from_cents(
        F.sum("_cents").over(lookback_window), F.sum("_amounts").over(lookback_window)
    )
    sort_cols = [F.desc("damaged_returns"), "product_id"]
    top_spikes = (
        _non_null_daily_totals(transactions)
        .withColumn("prior_avg_price", prior_avg_price)
        .withColumn(
            "_day_rank",
            F.row_number().over(
                product_window.orderBy(F.desc("damaged_returns"), "date")
            ),
        )
        .filter((F.col("_day_rank") == 1) & (F.col("damaged_returns") > 0))
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    # The unpartitioned window is safe here because its input has at most `top_n` rows.
    return top_spikes.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("spike_rank"),
        "product_id",
        F.col("date").alias("peak_date"),
        "damaged_returns",
        "avg_price",
        "prior_avg_price",
        F.try_divide("avg_price", "prior_avg_price").alias("price_ratio"),
    )
