"""Match live alerts with analyst reviews to find alerts that were not reviewed within the deadline."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampType

from tillwatch.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    hours_between,
    shifted_time_sequence,
    utc_day,
)
from tillwatch.operators.scoring import RiskScorer
from tillwatch.schemas import FEED_MESSAGE_SCHEMA, REVIEW_SCHEMA, build_schema
from tillwatch.sources.partitioned import (
    BatchLog,
    PartitionRewrite,
    UpdatableTable,
    partition_by_period,
)
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.history import ScoringHistory
from tillwatch.streaming.ingest import run_deduplicated_stream
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace

DEADLINE_HOURS = 72

_REVIEW_TIME_SCHEMA = build_schema(
    transaction_id=StringType(), reviewed_at=TimestampType()
)
_ALERT_SCHEMA = build_schema(
    transaction_id=StringType(), received_at=TimestampType(), risk_bucket=StringType()
)
_OUTCOME_SCHEMA = build_schema(
    _ALERT_SCHEMA, answered_at=TimestampType(), overdue=BooleanType()
)


def run_message_and_review_stream(
    feed: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, DataFrame, int], None],
    trigger: Pace,
) -> None:
    """Pass each batch's deduplicated messages, reviews and id to `process_batch`. Both streams share a checkpoint."""

    def split_and_process(batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter(F.isnull("_is_review")).select(
            FEED_MESSAGE_SCHEMA.names
        )
        process_batch(
            messages, batch.filter("_is_review").select(REVIEW_SCHEMA.names), batch_id
        )

    run_deduplicated_stream(
        feed,
        warehouse,
        job_name,
        split_and_process,
        trigger,
        beside=reviews.withColumn("_is_review", F.lit(True)),
    )


def track_overdue_alerts(
    feed: DataFrame,
    reviews: DataFrame,
    history: DataFrame,
    scorer: RiskScorer,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
    deadline_hours: int = DEADLINE_HOURS,
) -> DataFrame:
    """Record each alert's first review time within the deadline in `alert_outcomes`. Alerts without one are overdue.

    Either stream may lag arbitrarily far behind the other, which a watermarked stream-stream join would not allow.
    """
    review_times = BatchLog(warehouse, "review_times", _REVIEW_TIME_SCHEMA)
    layout = partition_by_period(utc_day("received_at"), warehouse.partition_days)
    outcomes = UpdatableTable(warehouse, "alert_outcomes", _OUTCOME_SCHEMA, layout)
    scoring_history = ScoringHistory(warehouse, "alert_outcomes", history)

    def plan_rewrite(messages: DataFrame, new_reviews: DataFrame) -> PartitionRewrite:
        scored = scorer.score(scoring_history.with_features(messages))
        new_alerts = materialize(
            scored.filter(scorer.rules.is_alert()).select(_ALERT_SCHEMA.names)
        )
        lookback_times = shifted_time_sequence(
            "reviewed_at", -deadline_hours * SECONDS_PER_HOUR, 0, SECONDS_PER_DAY
        )
        affected_times = new_alerts.select("received_at").union(
            new_reviews.select(F.explode(lookback_times))
        )
        partitions = outcomes.partitions_of(affected_times)
        existing_alerts = outcomes.read(partitions).drop("overdue")
        recent_reviews = review_times.read().filter(
            F.col("reviewed_at") >= new_alerts.agg(F.min("received_at")).scalar()
        )
        matched_reviews = _match_reviews_within_deadline(
            new_alerts, recent_reviews, deadline_hours
        ).union(
            _match_reviews_within_deadline(existing_alerts, new_reviews, deadline_hours)
        )
        return partitions, (
            existing_alerts.unionByName(new_alerts, allowMissingColumns=True)
            .unionByName(matched_reviews)
            .groupBy(_ALERT_SCHEMA.names)
            .agg(F.min("answered_at").alias("answered_at"))
            .withColumn("overdue", F.isnull("answered_at"))
        )

    def process_batch(
        messages: DataFrame, new_reviews: DataFrame, batch_id: int
    ) -> None:
        review_times.append(batch_id, new_reviews)
        outcomes.update(batch_id, lambda: plan_rewrite(messages, new_reviews))

    run_message_and_review_stream(
        feed, reviews, warehouse, "alert_outcomes", process_batch, trigger
    )
    return outcomes.read()


def _match_reviews_within_deadline(
    alerts: DataFrame, reviews: DataFrame, deadline_hours: int
) -> DataFrame:
    """Join alerts to reviews made within the deadline. Alerts are unique per id, so reviews are not duplicated."""
    within_deadline = hours_between("received_at", "reviewed_at").between(
        0, deadline_hours
    )
    matched = reviews.join(alerts, "transaction_id").filter(within_deadline)
    return matched.select(
        *_ALERT_SCHEMA.names, F.col("reviewed_at").alias("answered_at")
    )
