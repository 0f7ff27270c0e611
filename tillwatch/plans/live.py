"""Streaming jobs that read files as they land in a data folder. Pass the same warehouse to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.plans import inputs
from tillwatch.schemas import TRANSACTION_COLUMNS, WINDOW_FEATURES
from tillwatch.sources.tables import DataDir, stream_table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import bursts, defects, health, ingest, learning, reviews, risk
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace


def stream_load_csv(
    spark: SparkSession,
    csv_folder: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new CSV file in a folder to `transactions` exactly once; invalid lines go to `rejected_lines`."""
    return ingest.load_landing_files(
        csv_folder, warehouse or Warehouse.temporary(spark), pace
    )


def stream_dedupe_feed(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the feed, keeping the first message per transaction. Messages without an id are quarantined."""
    return ingest.ingest_first_messages(
        _stream_feed(spark, data_dir, pace),
        warehouse or Warehouse.temporary(spark),
        pace,
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each store's hourly message count against its baseline, to distinguish low traffic from a failing feed."""
    return health.track_feed_health(
        _stream_feed(spark, data_dir, pace),
        warehouse or Warehouse.temporary(spark),
        pace,
    )


def stream_features(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge the feed into a feature table, recomputing the 30 days after every new, late or corrected transaction."""
    feed = _stream_feed(spark, data_dir, pace)
    history = inputs.read_history(spark, data_dir)
    features = risk.maintain_features(
        feed, history, warehouse or Warehouse.temporary(spark), pace
    )
    return features.select(*TRANSACTION_COLUMNS, *WINDOW_FEATURES)


def stream_score(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each message on arrival against the history only, so that its score never has to be recomputed."""
    feed = _stream_feed(spark, data_dir, pace)
    history = inputs.read_history(spark, data_dir)
    scorer = inputs.load_scorer(spark, data_dir, rules)
    return risk.score_messages(
        feed, history, scorer, warehouse or Warehouse.temporary(spark), pace
    )


def stream_store_risk(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the `store_risk` view for the transactions in the feed."""
    feed = _stream_feed(spark, data_dir, pace)
    history = inputs.read_history(spark, data_dir)
    scorer = inputs.load_scorer(spark, data_dir, rules)
    return risk.track_store_risk(
        feed, history, scorer, warehouse or Warehouse.temporary(spark), pace
    )


def stream_product_risk(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the `product_risk` ranking for the transactions in the feed."""
    feed = _stream_feed(spark, data_dir, pace)
    history = inputs.read_history(spark, data_dir)
    scorer = inputs.load_scorer(spark, data_dir, rules)
    return risk.track_product_risk(
        feed, history, scorer, warehouse or Warehouse.temporary(spark), pace
    )


def monitor_risk_job(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the transactions, scores and alerts to match a full rebuild, and return the alerts."""
    feed = _stream_feed(spark, data_dir, pace)
    history = inputs.read_history(spark, data_dir)
    scorer = inputs.load_scorer(spark, data_dir, rules)
    return risk.monitor_transactions(
        feed, history, scorer, warehouse or Warehouse.temporary(spark), pace
    ).select(
        "transaction_id",
        "timestamp",
        "product_id",
        "store_location",
        "transaction_amount",
        "fraud_prob",
        "anomaly_score",
        "risk_bucket",
    )


def stream_defect_counts(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the feed's daily defect series. A day is finalized two days after it ends; later messages count as late."""
    return defects.track_defect_counts(
        _stream_feed(spark, data_dir, pace),
        warehouse or Warehouse.temporary(spark),
        pace,
    )


def stream_defect_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per product and day, as soon as its damaged returns exceed the product's historical threshold."""
    feed = _stream_feed(spark, data_dir, pace)
    history = inputs.read_history(spark, data_dir)
    return defects.emit_defect_alerts(
        feed, history, warehouse or Warehouse.temporary(spark), pace
    )


def stream_return_bursts(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect return bursts, a pattern typical of organised fraud.

    A burst is five or more returns of a product in one store, with gaps of at most one day.
    """
    return bursts.track_bursts(
        _stream_feed(spark, data_dir, pace),
        warehouse or Warehouse.temporary(spark),
        pace,
    )


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Match each alert from the feed to its first review within 72 hours, or mark it as overdue."""
    streams = _stream_feed(spark, data_dir, pace), _stream_reviews(
        spark, data_dir, pace
    )
    history = inputs.read_history(spark, data_dir)
    scorer = inputs.load_scorer(spark, data_dir, rules)
    return reviews.track_overdue_alerts(
        *streams, history, scorer, warehouse or Warehouse.temporary(spark), pace
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    half_life_days: float = learning.HALF_LIFE_DAYS,
) -> DataFrame:
    """Score the feed while incrementally training both models on the feed and the reviews.

    Returns each transaction's scores on arrival, produced by `model_version`, alongside those of the latest version.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    model_store = learning.VersionedModelStore(
        warehouse, inputs.load_scorer(spark, data_dir)
    )
    streams = _stream_feed(spark, data_dir, pace), _stream_reviews(
        spark, data_dir, pace
    )
    history = inputs.read_history(spark, data_dir)
    scores = learning.score_and_learn(
        *streams, history, model_store, warehouse, pace, half_life_days
    )
    return learning.compare_with_latest_scores(scores, model_store)


def _stream_feed(spark: SparkSession, data_dir: DataDir, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "transaction_feed", pace.files_per_batch)


def _stream_reviews(spark: SparkSession, data_dir: DataDir, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "alert_reviews", pace.files_per_batch)
