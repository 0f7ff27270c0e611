"""Exactly-once ingestion of CSV files and feed messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import has_id
from tillwatch.operators.csv_lines import select_valid_rows, parse_lines, rejected_lines
from tillwatch.operators.feed import arrival_order
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import (
    FEED_MESSAGE_SCHEMA,
    LOADED_TRANSACTION_SCHEMA,
    REJECTED_LINE_SCHEMA,
)
from tillwatch.sources.csv_files import report_hidden_files, stream_lines
from tillwatch.sources.partitioned import BatchLog
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.warehouse import REJECTED_LINES, TRANSACTIONS, Warehouse
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream

logger = logging.getLogger(__name__)


def run_deduplicated_stream(
    feed: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
    beside: DataFrame | None = None,
) -> None:
    """Call `run_stream` on the feed, deduplicated to the first message per transaction id.

    All rows of the optional stream `beside` are unioned in without deduplication.

    The state store holds only the message count and earliest arrival per id. An id is new if all of its messages
    are in the current batch. There is no watermark, because a message can be redelivered at any time.

    Files should land in arrival order. A message with an earlier arrival than the one already emitted for its id
    does not replace it; it is logged and written to `<job_name>_out_of_order`.
    """
    feed = feed.filter(has_id())
    messages = feed.select(
        "transaction_id", F.struct(*FEED_MESSAGE_SCHEMA.names).alias("_message")
    )
    id_stats = feed.groupBy("transaction_id").agg(
        F.count("*").alias("_ever"), F.min(arrival_order()).alias("_first")
    )
    stream = messages.unionByName(id_stats, allowMissingColumns=True)
    if beside is not None:
        stream = stream.unionByName(
            beside.select(F.struct("*").alias("_beside")), allowMissingColumns=True
        )

    def deduplicate_and_process(batch: DataFrame, batch_id: int) -> None:
        arrival_key = F.when(
            F.isnotnull("_message"),
            F.struct("_message.received_at", "_message.feed_id"),
        )
        earliest = materialize(
            batch.filter(has_id())
            .groupBy("transaction_id")
            .agg(
                F.min_by("_message", arrival_key).alias("_message"),
                (F.count("_message") == F.max("_ever")).alias("_is_new"),
                F.max("_first.feed_id").alias("_first_id"),
            )
            .filter("_message.feed_id = _first_id")
            .select("_message.*", "_is_new")
        )
        out_of_order = earliest.filter("NOT _is_new")
        if count := out_of_order.count():
            logger.warning(
                "%s: %d messages of batch %d came out of order",
                job_name,
                count,
                batch_id,
            )
            BatchLog(warehouse, f"{job_name}_out_of_order", FEED_MESSAGE_SCHEMA).append(
                batch_id, out_of_order
            )
        output_df = earliest.filter("_is_new").drop("_is_new")
        if beside is not None:
            output_df = output_df.unionByName(
                batch.filter(F.isnotnull("_beside")).select("_beside.*"),
                allowMissingColumns=True,
            )
        process_batch(output_df, batch_id)

    run_stream(stream, warehouse, job_name, deduplicate_and_process, trigger)


def ingest_first_messages(
    feed: DataFrame, warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each id's first message to `first_messages`, and messages without an id to `messages_without_id`."""
    first_messages = BatchLog(warehouse, "first_messages", FEED_MESSAGE_SCHEMA)
    quarantine = BatchLog(warehouse, "messages_without_id", FEED_MESSAGE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_messages.append(batch_id, batch.filter(has_id()))
        quarantine.append(batch_id, batch.filter(~has_id()))

    run_deduplicated_stream(
        feed,
        warehouse,
        "first_messages",
        process_batch,
        trigger,
        beside=feed.filter(~has_id()),
    )
    return first_messages.read()


def load_landing_files(
    landing_dir: str, warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append valid rows from the CSV files in `landing_dir` to the transactions table and quarantine rejected lines.

    If a batch load initialized the tables, the files it loaded are skipped by file name.
    """
    transactions = BatchLog(warehouse, TRANSACTIONS, LOADED_TRANSACTION_SCHEMA)
    quarantine = BatchLog(warehouse, REJECTED_LINES, REJECTED_LINE_SCHEMA)
    report_hidden_files(warehouse.spark, landing_dir)
    with scratch_scope(warehouse.spark):
        valid_row_files, rejected_line_files = (
            table.read(BatchLog.INITIAL_BATCH).select("file_name")
            for table in (transactions, quarantine)
        )
        preloaded_files = materialize(
            valid_row_files.union(rejected_line_files).distinct()
        )

        def process_batch(parsed: DataFrame, batch_id: int) -> None:
            parsed = lookup_join(parsed, preloaded_files, ["file_name"], "left_anti")
            transactions.append(batch_id, select_valid_rows(parsed))
            quarantine.append(batch_id, rejected_lines(parsed))

        lines = stream_lines(warehouse.spark, landing_dir, trigger.files_per_batch)
        run_stream(
            parse_lines(lines), warehouse, "landing_files", process_batch, trigger
        )
    return transactions.read()
