"""Aggregations of returns by reason, store and product. None of them require a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.amounts import mean_amount
from tillwatch.functions.dates import utc_month
from tillwatch.functions.outcomes import is_fraud, was_damaged, was_returned
from tillwatch.functions.statistics import share_where

# Product categories that have their own column in the return rate heat map.
MAIN_CATEGORIES = (
    "Electronics",
    "Apparel",
    "Home",
    "Toys",
    "Sports",
    "Beauty",
    "Tools",
    "Grocery",
)


def reasons_by_month(transactions: DataFrame) -> DataFrame:
    """Count returns by month, category and reason, with their share of the category's monthly sales and returns."""
    counts = (
        transactions.filter(F.col("timestamp").isNotNull())
        .groupBy(
            utc_month("timestamp").alias("month"), "product_category", "return_reason"
        )
        .agg(F.count("*").alias("returns"), F.count_if(is_fraud()).alias("frauds"))
    )
    returns = F.col("returns")
    month_category_window = Window.partitionBy("month", "product_category")
    shares = {
        "return_rate": returns / F.sum(returns).over(month_category_window),
        "share_of_returns": returns
        / F.sum(F.when(was_returned(), returns)).over(month_category_window),
    }
    return counts.withColumns(shares).filter(was_returned())


def return_rate_matrix(
    transactions: DataFrame, categories: Sequence[str] = MAIN_CATEGORIES
) -> DataFrame:
    """Pivot return rates to one row per store, with columns for each category, all other categories, and overall."""

    def return_rate_where(condition: Column) -> Column:
        return F.try_divide(
            F.count_if(condition & was_returned()), F.count_if(condition)
        )

    category = F.col("product_category")
    return (
        transactions.filter(F.col("store_location").isNotNull())
        .groupBy("store_location")
        .agg(
            *[
                return_rate_where(category == name).alias(name.lower())
                for name in categories
            ],
            return_rate_where(category.isNull() | ~category.isin(*categories)).alias(
                "other_categories"
            ),
            share_where(was_returned()).alias("all_categories"),
        )
    )


def product_behaviour(transactions: DataFrame) -> DataFrame:
    """Compute each product's transaction count, return rate, damaged return rate and mean amount."""
    return (
        transactions.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("transactions"),
            share_where(was_returned()).alias("return_rate"),
            share_where(was_damaged()).alias("damaged_rate"),
            mean_amount().alias("avg_amount"),
        )
    )


def with_probes(profiles: DataFrame, probes: DataFrame) -> DataFrame:
    """Union the profiles with known suspicious rows, which are flagged by `is_probe`."""
    return profiles.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True))
    )
