"""Tables initialised from historical data and upserted with new, late and corrected transactions from the feed.

Batches may be replayed, interrupted or out of order: the table always converges to the result of a
full rebuild from the latest message per id. A batch reads only the partitions near its changes,
and rewrites only those in which a row is inserted, deleted or updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwatch import schemas
from tillwatch.functions.dates import SECONDS_PER_DAY, shifted_time_sequence, utc_day
from tillwatch.functions.outcomes import has_id
from tillwatch.operators.features import (
    AffectedRanges,
    sort_for_compression,
    update_features,
    with_features,
)
from tillwatch.operators.feed import ChangeSet, to_merge_target, find_changes
from tillwatch.operators.scoring import RiskScorer
from tillwatch.operators.trailing import WINDOW_SECONDS
from tillwatch.sizing import small_tasks, estimate_task_count
from tillwatch.sources.id_lookup import sort_by_id, filter_by_ids
from tillwatch.sources.partitioned import (
    Layout,
    PartitionRewrite,
    UpdatableTable,
    partition_by_hash,
    partition_by_period,
    new_update_id,
)
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.warehouse import MERGED_TRANSACTIONS, TABLE_OPTIONS, Warehouse

# Rows for the same product share most of their text, so sorting them together improves file and shuffle compression.
_SORT_COLUMNS = ("product_id", "timestamp")


def transaction_layout(warehouse: Warehouse) -> Layout:
    """Partition by period and product hash. A change affects one product for at most 30 days, so it touches few partitions."""
    return partition_by_period(
        utc_day("timestamp"), warehouse.partition_days
    ) | partition_by_hash("product_id", warehouse.key_buckets)


class _IdIndex:
    """Index from each id to every partition that has ever contained it, stored as `<table>_id_index`.

    The index is append-only and written before the table, so entries are never missing. A stale entry only costs an extra read.
    """

    def __init__(self, warehouse: Warehouse, name: str, table: UpdatableTable):
        self._warehouse = warehouse
        self._name = f"{name}_id_index"
        self._table = table
        if not warehouse.exists(self._name):
            entries = table.locate("transaction_id")
            with small_tasks(warehouse.spark, estimate_task_count(entries)):
                warehouse.replace(self._name, sort_by_id(entries))

    def changes(self, messages: DataFrame) -> ChangeSet:
        entries = filter_by_ids(self._warehouse.read(self._name), messages)
        changes = find_changes(
            self._table.read(self._table.partitions_named(entries)), messages
        )
        writer = sort_by_id(
            self._table.locate("transaction_id", changes.added)
        ).write.options(**TABLE_OPTIONS)
        writer.saveAsTable(
            self._warehouse.qualified(self._name), format="parquet", mode="append"
        )
        return changes


def merge_into_transactions(
    warehouse: Warehouse, history: DataFrame, messages: DataFrame
) -> DataFrame:
    """Upsert messages into the stored copy of the history and return it. Messages without an id go to `unmerged_messages`."""
    table = UpdatableTable(
        warehouse,
        MERGED_TRANSACTIONS,
        schemas.MERGED_TRANSACTION_SCHEMA,
        transaction_layout(warehouse.sized_for(history)),
        initial=lambda: to_merge_target(history),
        order=_SORT_COLUMNS,
    )
    index = _IdIndex(warehouse, MERGED_TRANSACTIONS, table)

    def plan_rewrite() -> PartitionRewrite:
        changes = index.changes(messages)
        partitions = table.partitions_of(changes.places)
        return partitions, changes.added, changes.survivors(table.read(partitions))

    warehouse.append_new("unmerged_messages", messages.filter(~has_id()), "feed_id")
    with scratch_scope(warehouse.spark):
        table.update(new_update_id(), plan_rewrite)
    return table.read()


class FeatureTable:
    """Transactions with their features and, if a scorer is given, their scores.

    `revised_by` is the id of the last update that changed a row's window. Unaffected rows are not rescored,
    so build a new table when the models change.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        history: DataFrame,
        scorer: RiskScorer | None = None,
    ):
        self._warehouse = warehouse
        self.layout = transaction_layout(warehouse.sized_for(history))
        schema_parts = [
            schemas.MERGED_TRANSACTION_SCHEMA,
            schemas.FEATURES_SCHEMA,
            *([schemas.SCORES_SCHEMA] if scorer else []),
        ]

        def build_initial_rows() -> DataFrame:
            features = with_features(sort_for_compression(history))
            return to_merge_target(features).withColumn(
                "revised_by", F.lit(None).cast("string")
            )

        schema = schemas.build_schema(*schema_parts, revised_by=StringType())
        score_fn = scorer.score if scorer else None
        self._table = UpdatableTable(
            warehouse,
            name,
            schema,
            self.layout,
            build_initial_rows,
            score_fn,
            _SORT_COLUMNS,
        )
        self._index = _IdIndex(warehouse, name, self._table)

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        return self._table.read(partitions)

    def merge(self, update_id: str, messages: DataFrame) -> list[str]:
        """Upsert the messages, recompute every row whose window they affect, and return the rewritten partitions."""
        with scratch_scope(self._warehouse.spark):
            return self._table.update(
                update_id, lambda: self._plan(update_id, messages)
            )

    def _plan(self, update_id: str, messages: DataFrame) -> PartitionRewrite:
        changes = self._index.changes(messages)
        partition_seconds = self._warehouse.partition_days * SECONDS_PER_DAY
        window_timestamps = F.explode(
            shifted_time_sequence(
                "timestamp", -WINDOW_SECONDS, WINDOW_SECONDS, partition_seconds
            )
        ).alias("timestamp")
        partitions_to_read = self._table.partitions_of(
            changes.places.select("product_id", window_timestamps)
        )
        existing = changes.survivors(self.read(partitions_to_read))
        affected_ranges = AffectedRanges(changes.places)
        unscored = existing.drop(*schemas.SCORES_SCHEMA.names)
        updated = update_features(unscored, changes.added, affected_ranges).withColumn(
            "revised_by", F.lit(update_id)
        )
        partitions_to_rewrite = self._table.partitions_of(
            affected_ranges.inside(existing)
            .select(changes.places.columns)
            .union(changes.places)
        )
        return (
            partitions_to_rewrite,
            updated,
            affected_ranges.outside(
                changes.survivors(self.read(partitions_to_rewrite))
            ),
        )
