"""Load a CSV export into the transactions table."""

import csv
import logging

from pyspark.sql import DataFrame

from tillwatch.jobs.steps import StepOutcome
from tillwatch.operators import csv_lines
from tillwatch.schemas import (
    LOADED_TRANSACTION_SCHEMA,
    REJECTED_LINE_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tillwatch.sources.csv_files import (
    read_first_line,
    read_inferred,
    read_lines,
    report_hidden_files,
)
from tillwatch.sources.partitioned import BatchLog
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.small_tables import create_small_dataframe
from tillwatch.sources.warehouse import REJECTED_LINES, TRANSACTIONS, Warehouse

logger = logging.getLogger(__name__)


def load_if_missing(
    warehouse: Warehouse, csv_path: str, infer_schema: bool = False
) -> StepOutcome:
    """Create the transactions table from CSV files with a header, unless it already exists.

    Lines that don't match the declared schema go to a quarantine table. With `infer_schema`, the files may have
    extra or reordered columns and other number or timestamp formats, but a single malformed line fails the load.
    """
    table_existed = warehouse.exists(TRANSACTIONS)
    if not table_existed and infer_schema:
        warehouse.replace(
            TRANSACTIONS, read_inferred(warehouse.spark, csv_path, TRANSACTION_SCHEMA)
        )
    elif not table_existed:
        _load_with_declared_schema(warehouse, csv_path)
    return _report_load_outcome(
        warehouse.qualified(TRANSACTIONS),
        read_loaded_transactions(warehouse),
        table_existed,
    )


def read_loaded_transactions(warehouse: Warehouse) -> DataFrame:
    """Read the transactions table without the ingestion metadata columns `file_name` and `batch_id`."""
    return warehouse.read(TRANSACTIONS).drop("file_name", "batch_id")


def load_inferred_if_missing(
    warehouse: Warehouse, csv_path: str, table_name: str
) -> StepOutcome | None:
    """Create a table from CSV files with an inferred schema, unless it already exists.

    Column names come from the header and types from the values. Invalid lines go to `<table_name>_rejected`.
    If the table is missing and the input is empty, return None without creating it.
    """
    spark = warehouse.spark
    table_existed = warehouse.exists(table_name)
    if not table_existed:
        header = read_first_line(spark, csv_path)
        if header is None:
            return None
        (column_names,) = csv.reader([header])
        lines = csv_lines.drop_headers(read_lines(spark, csv_path), column_names)
        schema = csv_lines.detect_schema(lines, column_names)
        with scratch_scope(spark):
            parsed_df = materialize(csv_lines.parse_with_schema(lines, schema))
            rejected_df = parsed_df.filter("fault IS NOT NULL").select(
                REJECTED_LINE_SCHEMA.names
            )
            warehouse.replace(
                f"{table_name}_rejected", _with_hidden_files(rejected_df, csv_path)
            )
            warehouse.replace(
                table_name,
                parsed_df.filter("fault IS NULL")
                .drop(*REJECTED_LINE_SCHEMA.names)
                .toDF(*column_names),
            )
    return _report_load_outcome(
        warehouse.qualified(table_name), warehouse.read(table_name), table_existed
    )


def _report_load_outcome(table_name: str, df: DataFrame, reused: bool) -> StepOutcome:
    row_count = df.count()
    logger.info(
        "%s %s: %d rows, %d columns",
        "found" if reused else "loaded",
        table_name,
        row_count,
        len(df.columns),
    )
    return StepOutcome(reused, row_count)


def _with_hidden_files(rejected_df: DataFrame, csv_path: str) -> DataFrame:
    spark = rejected_df.sparkSession
    hidden_file_rows = [
        (name, None, csv_lines.HIDDEN_FILE)
        for name in report_hidden_files(spark, csv_path)
    ]
    return (
        rejected_df.union(
            create_small_dataframe(spark, hidden_file_rows, REJECTED_LINE_SCHEMA)
        )
        if hidden_file_rows
        else rejected_df
    )


def _load_with_declared_schema(warehouse: Warehouse, csv_path: str) -> None:
    """Write the transactions and quarantine tables as batch logs so the streaming loader can append to them."""
    with scratch_scope(warehouse.spark):
        parsed_df = materialize(
            csv_lines.parse_lines(read_lines(warehouse.spark, csv_path))
        )
        quarantine = BatchLog(warehouse, REJECTED_LINES, REJECTED_LINE_SCHEMA)
        quarantine.append(
            BatchLog.INITIAL_BATCH,
            _with_hidden_files(csv_lines.rejected_lines(parsed_df), csv_path),
        )
        # Write the transactions table last, because its existence marks the load as complete.
        BatchLog(
            warehouse,
            TRANSACTIONS,
            LOADED_TRANSACTION_SCHEMA,
            initial=lambda: csv_lines.select_valid_rows(parsed_df),
        )
    logger.info(
        "set %d bad lines aside in %s",
        quarantine.read().count(),
        warehouse.qualified(REJECTED_LINES),
    )
