"""Run Structured Streaming queries that write to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming job.

    Without an `interval`, such as "1 minute", the job processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
) -> None:
    """Pass each micro-batch and its id to `process_batch`, resuming from the job's checkpoint in this warehouse.

    After a failure the last batch is replayed with the same id, so `process_batch` must be idempotent.
    """

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be read repeatedly without re-running the stream's stateful operators.
        # This also moves it to the warehouse's session, as Spark disables adaptive execution in the stream's session.
        with scratch_scope(warehouse.spark):
            process_batch(materialize(batch, warehouse.spark), batch_id)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .queryName(warehouse.qualified(job_name))
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{job_name}")
        .foreachBatch(materialize_and_process)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
