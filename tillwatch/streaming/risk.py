"""Streaming jobs that incrementally update features, scores and risk views from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tillwatch.jobs.upserts import FeatureTable
from tillwatch.operators import risk_views
from tillwatch.operators.scoring import RiskScorer
from tillwatch.schemas import (
    FEATURES_SCHEMA,
    SCORES_SCHEMA,
    TRANSACTION_SCHEMA,
    build_schema,
)
from tillwatch.sources.partitioned import BatchLog, UpdatableTable, partition_by_hash
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.history import ScoringHistory
from tillwatch.streaming.ingest import run_deduplicated_stream
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_MESSAGE_SCORE_SCHEMA = build_schema(
    build_schema(feed_id=LongType(), transaction_id=StringType()),
    FEATURES_SCHEMA,
    SCORES_SCHEMA,
)
_STORE_SUMS_SCHEMA = build_schema(
    transactions=LongType(),
    returns=LongType(),
    scored_txns=LongType(),
    total_fraud_prob=DoubleType(),
    total_anomaly_score=DoubleType(),
    flagged_txns=LongType(),
)
_STORE_RISK_SCHEMA = build_schema(
    build_schema(store_location=StringType(), product_category=StringType()),
    _STORE_SUMS_SCHEMA,
    return_rate=DoubleType(),
    avg_fraud_prob=DoubleType(),
    avg_anomaly_score=DoubleType(),
)
_PRODUCT_SUMS_SCHEMA = build_schema(
    transactions=LongType(), total_fraud_prob=DoubleType(), flagged_txns=LongType()
)
_PRODUCT_TOTALS_SCHEMA = build_schema(
    build_schema(product_id=LongType()),
    _PRODUCT_SUMS_SCHEMA,
    max_anomaly_score=DoubleType(),
)


def score_messages(
    feed: DataFrame,
    history: DataFrame,
    scorer: RiskScorer,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append every message's scores to `message_scores`.

    Features depend only on the history and the message itself, so they never need recomputing.
    """
    scores = BatchLog(warehouse, "message_scores", _MESSAGE_SCORE_SCHEMA)
    scoring_history = ScoringHistory(warehouse, "message_scores", history)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scores.append(batch_id, scorer.score(scoring_history.with_features(batch)))

    run_stream(feed, warehouse, "message_scores", process_batch, trigger)
    return scores.read()


def track_store_risk(
    feed: DataFrame,
    history: DataFrame,
    scorer: RiskScorer,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate transactions by store and category into `live_store_risk`. Return the rows, highest risk first."""
    view = UpdatableTable(
        warehouse,
        "live_store_risk",
        _STORE_RISK_SCHEMA,
        partition_by_hash("store_location", 1),
    )
    scoring_history = ScoringHistory(warehouse, "live_store_risk", history)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _STORE_SUMS_SCHEMA.names]
        return risk_views.with_store_means(
            df.groupBy(risk_views.STORE_AND_CATEGORY).agg(*sums)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scored = scorer.score(scoring_history.with_features(batch))
        view.merge(
            batch_id,
            materialize(risk_views.store_totals(scored, scorer.rules)),
            aggregate_totals,
        )

    run_deduplicated_stream(feed, warehouse, "live_store_risk", process_batch, trigger)
    return risk_views.rank_stores(view.read())


def track_product_risk(
    feed: DataFrame,
    history: DataFrame,
    scorer: RiskScorer,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate transaction scores by product into `product_totals`. Return the products with their risk rank."""
    layout = partition_by_hash("product_id", warehouse.sized_for(history).key_buckets)
    totals = UpdatableTable(warehouse, "product_totals", _PRODUCT_TOTALS_SCHEMA, layout)
    scoring_history = ScoringHistory(warehouse, "product_totals", history)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _PRODUCT_SUMS_SCHEMA.names]
        return df.groupBy("product_id").agg(
            *sums, F.max("max_anomaly_score").alias("max_anomaly_score")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scored = scorer.score(scoring_history.with_features(batch))
        totals.merge(
            batch_id,
            materialize(risk_views.product_totals(scored, scorer.rules)),
            aggregate_totals,
        )

    run_deduplicated_stream(feed, warehouse, "product_totals", process_batch, trigger)
    return risk_views.rank_products(totals.read())


def maintain_features(
    feed: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each batch into `live_features` so it matches the features computed over the merged history and feed."""
    features = FeatureTable(warehouse, "live_features", history)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        features.merge(f"batch-{batch_id}", batch)

    run_stream(feed, warehouse, "live_features", process_batch, trigger)
    return features.read()


def monitor_transactions(
    feed: DataFrame,
    history: DataFrame,
    scorer: RiskScorer,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert scored transactions into `live_transactions`, refresh `live_alerts` and return the alerts.

    An alert is removed when a late or corrected message lowers its scores so that it no longer meets the alert rules.
    """
    transactions = FeatureTable(warehouse, "live_transactions", history, scorer)

    def select_alerts(partitions: list[str] | None = None) -> DataFrame:
        return transactions.read(partitions).filter(scorer.rules.is_alert())

    schema = build_schema(TRANSACTION_SCHEMA, SCORES_SCHEMA)
    alerts = UpdatableTable(
        warehouse, "live_alerts", schema, transactions.layout, initial=select_alerts
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = transactions.merge(f"batch-{batch_id}", batch)
        alerts.update(batch_id, lambda: (partitions, select_alerts(partitions)))

    run_stream(feed, warehouse, "live_transactions", process_batch, trigger)
    return alerts.read()
