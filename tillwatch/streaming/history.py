"""The static transaction history that streaming jobs use to compute features for incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.features import (
    SLOT_PARENTS,
    SLOT_SUMS_SCHEMA,
    find_boundary_slots,
    slot_sums,
    with_features_from_history,
)
from tillwatch.operators.trailing import WINDOW_SECONDS
from tillwatch.sources.small_tables import collect_at_most
from tillwatch.sources.warehouse import TABLE_OPTIONS, Warehouse, get_source_version

# Maximum boundary slots (hours, days and window-length periods) per micro-batch. Covers more than a century.
_MAX_CUT_SLOTS = 1_000_000


class ScoringHistory:
    """Pre-aggregated history that avoids a full scan, and a shuffle of all sales of a hot product, in every micro-batch.

    The history is rolled up once into `<job>_history` by day, hour and second, and sorted by time. Each batch reads
    daily aggregates across its windows, but hourly and per-second aggregates only at window boundaries. The rollup
    is rebuilt at job startup if the history has changed.
    """

    def __init__(self, warehouse: Warehouse, job: str, transactions: DataFrame):
        table = f"{job}_history"
        source_version = get_source_version(transactions)
        if warehouse.origin(table) != source_version:
            sums_df = slot_sums(transactions).withColumn(
                "stretch", F.floor(F.col("parent") / WINDOW_SECONDS)
            )
            # Each file covers only a few days, so Parquet page statistics let queries for other days skip it.
            sorted_df = sums_df.sortWithinPartitions(
                "stretch", "seconds", "parent", "product_id"
            )
            sorted_df.write.options(**TABLE_OPTIONS).parquet(
                warehouse.path(table), "overwrite", "stretch"
            )
            warehouse.mark_complete(table, source_version)
        self._sums = warehouse.spark.read.schema(
            f"{SLOT_SUMS_SCHEMA.toDDL()}, stretch long"
        ).parquet(warehouse.path(table))

    def with_features(self, messages_df: DataFrame) -> DataFrame:
        """Add features to each message, computed as if it were the only row appended to the history."""
        return with_features_from_history(messages_df, self.sums_for(messages_df))

    def sums_for(self, messages_df: DataFrame) -> DataFrame:
        """Read the child aggregates of the slots at the messages' window boundaries, using predicate pushdown."""
        boundary_slots = collect_at_most(
            find_boundary_slots(messages_df).drop("product_id").distinct(),
            _MAX_CUT_SLOTS,
            "slots in one batch",
        )
        predicates = (
            ["stretch IS NULL AND parent IS NULL"]
            if any(start is None for _, start in boundary_slots)
            else ["false"]
        )
        for slot_seconds, parent_seconds in SLOT_PARENTS.items():
            if parent_starts := sorted(
                start
                for duration, start in boundary_slots
                if duration == parent_seconds and start is not None
            ):
                partitions_sql = ", ".join(
                    str(partition)
                    for partition in sorted(
                        {start // WINDOW_SECONDS for start in parent_starts}
                    )
                )
                parents_sql = ", ".join(f"{start}L" for start in parent_starts)
                predicates.append(
                    f"stretch IN ({partitions_sql}) AND seconds = {slot_seconds} AND parent IN ({parents_sql})"
                )
        return self._sums.filter(" OR ".join(predicates)).select(SLOT_SUMS_SCHEMA.names)
