"""Plans for transaction ingestion and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.load import (
    load_inferred_if_missing,
    load_if_missing,
    read_loaded_transactions,
)
from tillwatch.jobs.upserts import merge_into_transactions
from tillwatch.operators.csv_lines import audit_files, detect_column_types
from tillwatch.operators.quality import run_quality_checks, describe_columns
from tillwatch.plans import inputs
from tillwatch.schemas import LOAD_DESCRIPTION_SCHEMA, TRANSACTION_COLUMNS
from tillwatch.sources.small_tables import create_small_dataframe
from tillwatch.sources.tables import DataDir, read_table
from tillwatch.sources.warehouse import Warehouse


def audit_csv_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit each export file before loading, reporting the number of valid lines and the errors in the rest."""
    return audit_files(read_table(spark, data_dir, "transaction_csv_lines"))


def detect_csv_schema(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Infer each export file's column types from its values, to show where schema inference would go wrong."""
    return detect_column_types(read_table(spark, data_dir, "transaction_csv_lines"))


def load_transactions(
    spark: SparkSession,
    csv_path: str,
    warehouse: Warehouse | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Load CSV files into the `transactions` table unless it exists; invalid lines go to `rejected_lines`."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_if_missing(warehouse, csv_path, infer_schema)
    return read_loaded_transactions(warehouse)


def load_with_detected_schema(
    spark: SparkSession,
    csv_path: str,
    warehouse: Warehouse | None = None,
    table: str = "detected_transactions",
) -> DataFrame:
    """Load CSV files with an inferred schema, unless the table exists, and describe each stored column.

    A column is inferred as integer, decimal or timestamp if 90% of its values have that type. Lines with a type
    mismatch or a malformed structure go to `<table>_rejected`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    load_result = load_inferred_if_missing(warehouse, csv_path, table)
    if load_result is None:
        return create_small_dataframe(spark, [], LOAD_DESCRIPTION_SCHEMA)
    rejected_count = (
        warehouse.read(f"{table}_rejected").filter("line IS NOT NULL").count()
    )
    count_columns = {
        "table_rows": F.lit(load_result.table_rows),
        "rejected_lines": F.lit(rejected_count),
    }
    return (
        describe_columns(warehouse.read(table))
        .withColumns(count_columns)
        .to(LOAD_DESCRIPTION_SCHEMA)
    )


def validate_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the nulls, duplicate rows, non-unique ids, unexpected values and unknown categories in the history."""
    return run_quality_checks(
        inputs.read_history(spark, data_dir), inputs.fraud_model(spark, data_dir)
    )


def scan_table(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse: Warehouse | None = None,
    table: str = "labeled_transactions",
) -> DataFrame:
    """Write an input table to the warehouse under the same name, and read all of its rows back."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.replace(table, read_table(spark, data_dir, table))
    return warehouse.read(table)


def merge_transaction_feed(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the history; `origin` marks rows as unchanged, updated or inserted."""
    feed = read_table(spark, data_dir, "transaction_feed")
    merged_df = merge_into_transactions(
        warehouse or Warehouse.temporary(spark),
        inputs.read_history(spark, data_dir),
        feed,
    )
    return merged_df.select(*TRANSACTION_COLUMNS, "origin")
