"""Upsert logic for the transaction feed. Each message is a full snapshot of one transaction, so the last write wins."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import has_id
from tillwatch.operators.skew import lookup_join, bloom_prefilter
from tillwatch.schemas import FEED_MESSAGE_SCHEMA, MERGED_TRANSACTION_SCHEMA
from tillwatch.sizing import materialize_lookup_table
from tillwatch.sources.scratch import materialize

# Values of the `origin` column, which records how a row entered the merge target.
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


def arrival_order() -> Column:
    """Return a sort key that orders messages by arrival."""
    return F.struct("received_at", "feed_id")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each transaction ID."""
    latest = F.max_by(F.struct(*FEED_MESSAGE_SCHEMA.names), arrival_order())
    return (
        messages.filter(has_id())
        .groupBy("transaction_id")
        .agg(latest.alias("message"))
        .select("message.*")
    )


def to_merge_target(history: DataFrame) -> DataFrame:
    """Add the feed metadata columns needed to use the history as a merge target."""
    null_metadata = {
        name: F.lit(None).cast(FEED_MESSAGE_SCHEMA[name].dataType)
        for name in ("feed_id", "received_at")
    }
    return history.withColumns({**null_metadata, "origin": F.lit(KEPT)})


@dataclass(frozen=True)
class ChangeSet:
    """Changes from one feed batch: the rows to add, and the ID, product and timestamp of the rows to remove."""

    added: DataFrame
    removed: DataFrame

    @property
    def places(self) -> DataFrame:
        """The product ID and timestamp of every added or removed row."""
        return self.added.select("product_id", "timestamp").union(
            self.removed.select("product_id", "timestamp")
        )

    @cached_property
    def _removed_ids(self) -> DataFrame:
        return materialize_lookup_table(
            self.removed.select("transaction_id").distinct()
        )

    def survivors(self, target: DataFrame) -> DataFrame:
        return lookup_join(target, self._removed_ids, ["transaction_id"], "left_anti")


def find_changes(target: DataFrame, messages: DataFrame) -> ChangeSet:
    """Compute an upsert in which the latest message for each ID replaces all target rows with that ID.

    Target rows record their source message, and messages that are not newer are ignored, so the merge is
    idempotent and batches can arrive out of order. `target` is scanned once, reading only five columns.
    """
    latest_arrivals = (
        messages.filter(has_id())
        .groupBy("transaction_id")
        .agg(F.max(arrival_order()).alias("_offered"))
    )
    is_outdated = F.col("feed_id").isNull() | (arrival_order() < F.col("_offered"))
    candidates = bloom_prefilter(target.filter(has_id()), messages, ["transaction_id"])
    matches = materialize(
        lookup_join(candidates, latest_arrivals, ["transaction_id"], "inner")
        .select(
            "transaction_id",
            "product_id",
            "timestamp",
            is_outdated.alias("_is_outdated"),
        )
        .distinct()
    )
    added = materialize(
        get_latest_messages(messages)
        .join(
            matches.select("transaction_id", "_is_outdated").distinct(),
            "transaction_id",
            "left",
        )
        .withColumn(
            "origin",
            F.when(F.isnull("_is_outdated"), INSERTED).when(
                F.col("_is_outdated"), UPDATED
            ),
        )
        .filter(F.col("origin").isNotNull())
        .select(MERGED_TRANSACTION_SCHEMA.names)
    )
    return ChangeSet(added, matches.filter("_is_outdated").drop("_is_outdated"))


def preview_merge(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the history with the messages upserted, for jobs that don't need to persist the merged table."""
    target = to_merge_target(history)
    changes = find_changes(target, messages)
    return changes.survivors(target).unionByName(changes.added)
