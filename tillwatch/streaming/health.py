"""Feed health monitoring. A store with missing or malformed messages raises no alerts, so it could go unnoticed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillwatch.functions.dates import SECONDS_PER_DAY, hours_between, utc_day, utc_hour
from tillwatch.functions.outcomes import has_id
from tillwatch.schemas import build_schema
from tillwatch.sources.partitioned import UpdatableTable, partition_by_period
from tillwatch.sources.small_tables import collect_as_literal
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Each hour is compared with the same hour of day over this many preceding days.
BASELINE_DAYS = 7

# Poisson counts have a standard deviation of sqrt(mean). A drop of this many sigmas below baseline is significant.
SHORTFALL_SIGMAS = 3

_STORE_HOUR_SCHEMA = build_schema(hour=TimestampType(), store_location=StringType())
_COUNTS_SCHEMA = build_schema(
    messages=LongType(), without_id=LongType(), undated=LongType()
)
_HEALTH_SCHEMA = build_schema(
    _STORE_HOUR_SCHEMA, _COUNTS_SCHEMA, max_lag_hours=DoubleType()
)


def track_feed_health(
    feed_df: DataFrame, warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain total and malformed message counts and the maximum lag per store and arrival hour in `feed_health`.

    Return the metrics with gaps filled by `with_silent_hours`.
    """
    health_table = UpdatableTable(
        warehouse,
        "feed_health",
        _HEALTH_SCHEMA,
        partition_by_period(utc_day("hour"), warehouse.partition_days),
    )

    def aggregate_hourly_metrics(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names]
        return df.groupBy(_STORE_HOUR_SCHEMA.names).agg(
            *sum_exprs, F.max("max_lag_hours").alias("max_lag_hours")
        )

    increments_df = feed_df.select(
        utc_hour("received_at").alias("hour"),
        "store_location",
        F.lit(1).cast("long").alias("messages"),
        (~has_id()).cast("long").alias("without_id"),
        F.isnull("timestamp").cast("long").alias("undated"),
        hours_between("timestamp", "received_at").alias("max_lag_hours"),
    )
    run_stream(
        increments_df,
        warehouse,
        "feed_health",
        lambda batch_df, batch_id: health_table.merge(
            batch_id, batch_df, aggregate_hourly_metrics
        ),
        trigger,
    )
    return with_silent_hours(health_table.read())


def with_silent_hours(health_df: DataFrame) -> DataFrame:
    """Zero-fill each store's missing hours, from its first hour to the feed's latest, and flag drops in volume.

    `usual_messages` is the mean for the same hour on preceding days, and is null on a store's first day. `is_failing`
    flags hours significantly below that baseline, which distinguishes an outage from a normally low-volume store.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    next_observed_hour = F.lead("hour").over(
        Window.partitionBy("store_location").orderBy("hour")
    )
    fill_until = F.coalesce(
        next_observed_hour - one_hour, collect_as_literal(health_df.agg(F.max("hour")))
    )
    intervals_df = health_df.withColumn("_until", fill_until)
    hours_df = intervals_df.withColumn(
        "_hour", F.explode(F.sequence("hour", "_until", one_hour))
    )
    is_observed = F.col("_hour") == F.col("hour")
    filled_df = hours_df.select(
        F.col("_hour").alias("hour"),
        "store_location",
        *[
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in _COUNTS_SCHEMA.names
        ],
        F.when(is_observed, F.col("max_lag_hours")).alias("max_lag_hours"),
    )
    hour_of_day_window = Window.partitionBy(
        "store_location", F.pmod(F.unix_seconds("hour"), SECONDS_PER_DAY)
    ).orderBy("hour")
    baseline_df = filled_df.withColumn(
        "usual_messages",
        F.avg("messages").over(hour_of_day_window.rowsBetween(-BASELINE_DAYS, -1)),
    )
    shortfall = F.col("usual_messages") - F.col("messages")
    return baseline_df.withColumn(
        "is_failing",
        (shortfall > SHORTFALL_SIGMAS * F.sqrt("usual_messages")).eqNullSafe(True),
    )
