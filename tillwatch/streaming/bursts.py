"""Bursts of returns of one product in one store, the sign of clustered return fraud."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillwatch.functions.amounts import to_cents
from tillwatch.functions.dates import MICROS_PER_HOUR, hours_between, utc_day
from tillwatch.functions.outcomes import was_returned
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import build_schema
from tillwatch.sources.partitioned import (
    PartitionRewrite,
    UpdatableTable,
    partition_by_period,
)
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.ingest import run_deduplicated_stream
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace

GAP_HOURS = 24
MIN_BURST_RETURNS = 5

_BURST_KEY_COLUMNS = ["product_id", "store_location"]
_BURST_SCHEMA = build_schema(
    product_id=LongType(),
    store_location=StringType(),
    first_at=TimestampType(),
    last_at=TimestampType(),
    returns=LongType(),
    total_amount=DoubleType(),
)


def track_bursts(
    feed: DataFrame,
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    gap_hours: float = GAP_HOURS,
    min_returns: int = MIN_BURST_RETURNS,
) -> DataFrame:
    """Keep the runs of returns at most `gap_hours` apart in `return_bursts`. Returns those of `min_returns` or more.

    Short runs are kept as well, because a return that comes in late can extend one or join two. A
    session window would need a watermark, and would drop such a return.

    Runs are stored by the day on which they end. A batch reads none that ended more than a gap before its earliest
    return, and rewrites only the days of the runs that it reaches.
    """
    layout = partition_by_period(utc_day("last_at"), warehouse.partition_days)
    bursts = UpdatableTable(warehouse, "return_bursts", _BURST_SCHEMA, layout)
    gap = F.make_dt_interval(secs=F.lit(gap_hours * 3600))

    def plan(spans: DataFrame) -> PartitionRewrite:
        bounds = (F.min("first_at") - gap).alias("_from"), (
            F.max("last_at") + gap
        ).alias("_to")
        reach = spans.groupBy(*_BURST_KEY_COLUMNS).agg(*bounds)
        recent = bursts.read_from(reach.agg(F.min("_from").alias("last_at")))
        reached = lookup_join(recent, reach, _BURST_KEY_COLUMNS, "inner").filter(
            "last_at >= _from AND first_at <= _to"
        )
        reached = materialize(reached.select(_BURST_SCHEMA.names))
        joined = materialize(merge_intervals(reached.unionByName(spans), gap_hours))
        partitions = bursts.partitions_of(reached.unionByName(joined))
        return partitions, bursts.read(partitions).join(
            reached, [*_BURST_KEY_COLUMNS, "first_at"], "left_anti"
        ).unionByName(joined)

    def handle(messages: DataFrame, batch_id: int) -> None:
        returns = messages.filter(was_returned()).dropna(
            subset=[*_BURST_KEY_COLUMNS, "timestamp"]
        )
        spans = returns.select(
            *_BURST_KEY_COLUMNS,
            "timestamp",
            "timestamp",
            F.lit(1).cast("long"),
            "transaction_amount"
        )
        bursts.update(batch_id, lambda: plan(spans.toDF(*_BURST_SCHEMA.names)))

    run_deduplicated_stream(feed, warehouse, "return_bursts", handle, pace)
    return bursts.read().filter(F.col("returns") >= min_returns)


def merge_intervals(spans: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Join the spans of a product and store that overlap or lie at most `gap_hours` apart."""
    # Spans that start in the same slot of one gap belong together anyway. Joining them first leaves
    # the window one row per slot, however many returns a product has.
    slots = _merge_intervals_by_group(
        spans, F.floor(F.unix_micros("first_at") / (gap_hours * MICROS_PER_HOUR))
    )
    in_order = Window.partitionBy(*_BURST_KEY_COLUMNS).orderBy("first_at")
    reached = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = slots.withColumn(
        "_after_gap", hours_between(reached, "first_at") > gap_hours
    )
    return _merge_intervals_by_group(marked, F.count_if("_after_gap").over(in_order))


def _merge_intervals_by_group(spans: DataFrame, group: Column) -> DataFrame:
    return (
        spans.withColumn("_group", group)
        .groupBy(*_BURST_KEY_COLUMNS, "_group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("returns").alias("returns"),
            (F.sum(to_cents("total_amount")) / 100).alias("total_amount"),
        )
        .drop("_group")
    )
