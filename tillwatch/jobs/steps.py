"""Run job steps sequentially and record the outcome of each."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from tillwatch.schemas import build_schema
from tillwatch.sources.partitioned import BatchLog
from tillwatch.sources.small_tables import create_small_dataframe
from tillwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STEP_RECORD_SCHEMA = build_schema(
    job=StringType(),
    run_no=IntegerType(),
    step_no=IntegerType(),
    step_name=StringType(),
    status=StringType(),
    reused=BooleanType(),
    table_rows=LongType(),
    seconds=DoubleType(),
)


@dataclass(frozen=True)
class StepOutcome:
    """Result of a step: whether it reused existing output, and the row count of its output table."""

    reused: bool = False
    table_rows: int | None = None


def _run_log(warehouse: Warehouse) -> BatchLog:
    return BatchLog(warehouse, "job_runs", _STEP_RECORD_SCHEMA)


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every step started in this warehouse, ordered by run and step number."""
    return _run_log(warehouse).read().orderBy("run_no", "step_no")


def run_steps(
    warehouse: Warehouse,
    job_name: str,
    steps: Mapping[str, Callable[[], StepOutcome | None]],
) -> None:
    """Run the steps in order. The first failure is recorded and propagated, and the remaining steps are skipped."""
    records = []
    try:
        for step_no, (step_name, step) in enumerate(steps.items(), 1):
            logger.info(
                "%s: step %d of %d, %s, starts",
                job_name,
                step_no,
                len(steps),
                step_name,
            )
            start_time, status, outcome = time.monotonic(), "FAILED", StepOutcome()
            try:
                outcome, status = step() or outcome, "OK"
            finally:
                elapsed_seconds = time.monotonic() - start_time
                level = logging.INFO if status == "OK" else logging.ERROR
                logger.log(
                    level,
                    "%s: %s %s after %.1f s",
                    job_name,
                    step_name,
                    status,
                    elapsed_seconds,
                )
                records.append(
                    (
                        step_no,
                        step_name,
                        status,
                        outcome.reused,
                        outcome.table_rows,
                        elapsed_seconds,
                    )
                )
    finally:
        run_log = _run_log(warehouse)
        run_no = (run_log.read().agg(F.max("run_no")).first()[0] or 0) + 1
        records_df = create_small_dataframe(
            warehouse.spark,
            [(job_name, run_no, *record) for record in records],
            _STEP_RECORD_SCHEMA,
        )
        run_log.append(run_no, records_df.coalesce(1))
