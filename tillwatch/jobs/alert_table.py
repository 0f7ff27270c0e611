"""Analyst review queue with one row per alerted transaction and its review status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillwatch.functions.outcomes import has_id
from tillwatch.operators.alerts import of_last_review, with_reviews
from tillwatch.schemas import REVIEW_SCHEMA, build_schema
from tillwatch.sources.partitioned import (
    PartitionRewrite,
    UpdatableTable,
    partition_by_hash,
    new_update_id,
)
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.small_tables import create_small_dataframe
from tillwatch.sources.warehouse import Warehouse

_TABLE = "alert_status"
_REVIEW_LOG = "review_log"

_ALERT_SCHEMA = build_schema(
    transaction_id=StringType(), alert_rows=LongType(), max_fraud_prob=DoubleType()
)
_LAST_REVIEW_SCHEMA = build_schema(
    reviewed_at=TimestampType(), reviewer=StringType(), verdict=StringType()
)
_SCHEMA = build_schema(
    _ALERT_SCHEMA,
    build_schema(status=StringType(), reviews=LongType()),
    _LAST_REVIEW_SCHEMA,
)


class AlertTable:
    """Persistent alert table. Construction upserts the given alerts, retaining earlier alerts and their reviews."""

    def __init__(self, warehouse: Warehouse, alerts: DataFrame):
        self._warehouse = warehouse
        alerts_by_id = (
            alerts.filter(has_id())
            .groupBy("transaction_id")
            .agg(
                F.count("*").alias("alert_rows"),
                F.max("fraud_prob").alias("max_fraud_prob"),
            )
        )
        table_existed = warehouse.exists(_TABLE)
        partitioning = partition_by_hash(
            "transaction_id", warehouse.sized_for(alerts).key_buckets
        )
        self._table = UpdatableTable(
            warehouse,
            _TABLE,
            _SCHEMA,
            partitioning,
            initial=lambda: self._with_status(alerts_by_id),
        )
        if table_existed:
            with scratch_scope(warehouse.spark):
                self._table.update(
                    new_update_id(), lambda: self._upsert(materialize(alerts_by_id))
                )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge_reviews(self, reviews: DataFrame) -> None:
        """Merge a batch of reviews. The full history is retained, so merges are idempotent and order-independent."""
        self._warehouse.append_new(_REVIEW_LOG, reviews, "review_id")
        partitions = self._table.partitions_of(reviews)
        self._table.update(
            new_update_id(),
            lambda: (partitions, self._with_status(self._table.read(partitions))),
        )

    def _upsert(self, alerts: DataFrame) -> PartitionRewrite:
        partitions = self._table.partitions_of(alerts)
        unchanged_alerts = (
            self._table.read(partitions)
            .join(alerts, "transaction_id", "left_anti")
            .select(_ALERT_SCHEMA.names)
        )
        return partitions, self._with_status(unchanged_alerts.unionByName(alerts))

    def _with_status(self, alerts: DataFrame) -> DataFrame:
        if self._warehouse.exists(_REVIEW_LOG):
            reviews = self._warehouse.read(_REVIEW_LOG)
        else:
            reviews = create_small_dataframe(self._warehouse.spark, [], REVIEW_SCHEMA)
        aggregates = F.count("*").alias("reviews"), *map(
            of_last_review, _LAST_REVIEW_SCHEMA.names
        )
        alerts_with_reviews = with_reviews(
            alerts.select(_ALERT_SCHEMA.names), reviews, *aggregates
        ).fillna({"reviews": 0})
        return alerts_with_reviews.withColumn(
            "status", F.when(F.col("reviews") > 0, "reviewed").otherwise("open")
        )
