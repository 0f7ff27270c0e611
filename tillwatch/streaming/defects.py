"""Streaming counts and alerts for damaged returns per product and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from tillwatch.functions.amounts import to_cents, mean_from_cents
from tillwatch.functions.dates import end_of_utc_day, hours_between, utc_day
from tillwatch.functions.outcomes import was_damaged
from tillwatch.operators.defects import damaged_limits
from tillwatch.operators.ranking import with_running_total
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import build_schema
from tillwatch.sources.partitioned import (
    BatchLog,
    PartitionRewrite,
    UpdatableTable,
    partition_by_period,
)
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.ingest import run_deduplicated_stream
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace

ALLOWED_LATENESS_HOURS = 48
MIN_ALERT_RETURNS = 3

_PRODUCT_DAY_SCHEMA = build_schema(product_id=LongType(), date=DateType())
_DAILY_SUMS_SCHEMA = build_schema(
    damaged_returns=LongType(),
    total_txns=LongType(),
    late_txns=LongType(),
    cents=DoubleType(),
    amounts=LongType(),
)
_DAILY_COUNTS_SCHEMA = build_schema(
    _PRODUCT_DAY_SCHEMA, _DAILY_SUMS_SCHEMA, avg_price=DoubleType()
)
_ALERT_SCHEMA = build_schema(
    _PRODUCT_DAY_SCHEMA,
    feed_id=LongType(),
    received_at=TimestampType(),
    damaged_limit=DoubleType(),
)
_ALERT_STATE_SCHEMA = build_schema(_ALERT_SCHEMA, damaged_returns=LongType())


def track_defect_counts(
    feed_df: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
    allowed_lateness_hours: float = ALLOWED_LATENESS_HOURS,
) -> DataFrame:
    """Maintain daily aggregates per product in `defect_counts`.

    Messages received `allowed_lateness_hours` or more after the end of their event day count only as late. Unlike
    a watermark, this cutoff depends on the message alone and not on the rest of its micro-batch.
    """
    counts_table = UpdatableTable(
        warehouse,
        "defect_counts",
        _DAILY_COUNTS_SCHEMA,
        partition_by_period(F.col("date"), warehouse.partition_days),
    )
    is_on_time = (
        hours_between(end_of_utc_day("timestamp"), "received_at")
        < allowed_lateness_hours
    )

    def aggregate_daily_counts(df: DataFrame) -> DataFrame:
        sums_df = df.groupBy(_PRODUCT_DAY_SCHEMA.names).agg(
            *[F.sum(name).alias(name) for name in _DAILY_SUMS_SCHEMA.names]
        )
        return sums_df.withColumn(
            "avg_price", mean_from_cents(F.col("cents"), F.col("amounts"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.filter(F.col("timestamp").isNotNull()).select(
            "product_id",
            utc_day("timestamp").alias("date"),
            (is_on_time & was_damaged()).cast("long").alias("damaged_returns"),
            is_on_time.cast("long").alias("total_txns"),
            (~is_on_time).cast("long").alias("late_txns"),
            F.when(is_on_time, to_cents()).alias("cents"),
            (is_on_time & F.col("transaction_amount").isNotNull())
            .cast("long")
            .alias("amounts"),
        )
        counts_table.merge(batch_id, increments_df, aggregate_daily_counts)

    run_deduplicated_stream(feed_df, warehouse, "defect_counts", process_batch, trigger)
    return counts_table.read().select(
        *_PRODUCT_DAY_SCHEMA.names,
        "damaged_returns",
        "avg_price",
        "total_txns",
        "late_txns",
    )


def emit_defect_alerts(
    feed_df: DataFrame,
    history_df: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
    min_returns: int = MIN_ALERT_RETURNS,
) -> DataFrame:
    """Append a single alert to `defect_alerts` when a product's daily damaged returns exceed its threshold.

    Thresholds are computed from the history on the first run and persisted. Running counts are stored in
    `defect_watch`. Return the product-days that triggered an alert, with their current counts.
    """
    if not warehouse.exists("damaged_limits"):
        warehouse.replace("damaged_limits", damaged_limits(history_df))
    thresholds_df = warehouse.read("damaged_limits")
    state_table = UpdatableTable(
        warehouse,
        "defect_watch",
        _ALERT_STATE_SCHEMA,
        partition_by_period(F.col("date"), warehouse.partition_days),
    )
    alert_log = BatchLog(warehouse, "defect_alerts", _ALERT_SCHEMA)

    def plan_rewrite(returns_df: DataFrame) -> PartitionRewrite:
        partitions = state_table.partitions_of(returns_df)
        return partitions, _accumulate_damaged_returns(
            state_table.read(partitions), returns_df, thresholds_df, min_returns
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        damaged_df = batch_df.filter(was_damaged()).dropna(
            subset=["product_id", "timestamp"]
        )
        returns_df = damaged_df.select(
            "product_id", utc_day("timestamp").alias("date"), "received_at", "feed_id"
        )
        partitions = state_table.update(batch_id, lambda: plan_rewrite(returns_df))
        alert_log.append(
            batch_id,
            state_table.read(partitions).join(returns_df, "feed_id", "left_semi"),
        )

    run_deduplicated_stream(feed_df, warehouse, "defect_watch", process_batch, trigger)
    return state_table.read().filter(F.col("feed_id").isNotNull())


def _accumulate_damaged_returns(
    state_df: DataFrame,
    returns_df: DataFrame,
    thresholds_df: DataFrame,
    min_returns: int,
) -> DataFrame:
    """Add new returns to the daily counts. Only the return that crosses the threshold triggers an alert."""
    numbered_df = with_running_total(
        returns_df,
        "_nth",
        F.lit(1),
        ["received_at", "feed_id"],
        _PRODUCT_DAY_SCHEMA.names,
    )
    prior_counts_df = state_df.select(
        *_PRODUCT_DAY_SCHEMA.names, F.col("damaged_returns").alias("_before")
    )
    with_thresholds_df = lookup_join(numbered_df, thresholds_df, ["product_id"]).fillna(
        {"damaged_limit": 0.0}
    )
    with_counts_df = lookup_join(
        with_thresholds_df, prior_counts_df, _PRODUCT_DAY_SCHEMA.names
    ).fillna({"_before": 0})
    triggers_alert = F.col("_before") + F.col("_nth") == F.greatest(
        F.floor("damaged_limit") + 1, F.lit(min_returns)
    )
    increments_df = with_counts_df.select(
        *_PRODUCT_DAY_SCHEMA.names,
        F.when(triggers_alert, F.col("feed_id")).alias("feed_id"),
        F.when(triggers_alert, F.col("received_at")).alias("received_at"),
        "damaged_limit",
        F.lit(1).alias("damaged_returns"),
    )
    return (
        state_df.unionByName(increments_df)
        .groupBy(_PRODUCT_DAY_SCHEMA.names)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("feed_id", "received_at", "damaged_limit")
            ],
            F.sum("damaged_returns").alias("damaged_returns"),
        )
    )
