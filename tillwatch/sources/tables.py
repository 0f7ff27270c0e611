"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`.

A warehouse directory populated by the risk job can be used instead. Its loaded transactions then
serve as the history, and its trained models as the deployed models.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.sources import files, warehouse

TABLE_SCHEMAS = {
    "retail_transactions": schemas.TRANSACTION_SCHEMA,
    "labeled_transactions": schemas.AUDITED_TRANSACTION_SCHEMA,
    "transaction_feed": schemas.FEED_MESSAGE_SCHEMA,
    "transaction_csv_lines": schemas.CSV_LINE_SCHEMA,
    "alert_reviews": schemas.REVIEW_SCHEMA,
    "alert_thresholds": schemas.THRESHOLD_SETTING_SCHEMA,
    "return_profiles": schemas.RETURN_PROFILE_SCHEMA,
    "return_profile_probes": schemas.RETURN_PROFILE_SCHEMA,
    "deployed_fraud_model": schemas.FRAUD_MODEL_SCHEMA,
    "deployed_anomaly_model": schemas.ANOMALY_MODEL_SCHEMA,
}

_WAREHOUSE_TABLES = {
    "retail_transactions": warehouse.TRANSACTIONS,
    "deployed_fraud_model": warehouse.FRAUD_MODEL,
    "deployed_anomaly_model": warehouse.ANOMALY_MODEL,
}


@dataclass(frozen=True)
class DataFolder:
    """A data directory or warehouse with optional overrides for the history and model tables.

    Each override is a table name in the directory, such as `merged_transactions` or `live_fraud_models/batch_id=7`, or
    an absolute path. `stages` is another warehouse to check for up-to-date features and scores.
    """

    path: str
    transactions: str | None = None
    fraud_model: str | None = None
    anomaly_model: str | None = None
    stages: str | None = None

    def __str__(self) -> str:
        return self.path

    def chosen_as(self, table: str) -> str | None:
        return dict(
            zip(
                _WAREHOUSE_TABLES,
                (self.transactions, self.fraud_model, self.anomaly_model),
            )
        ).get(table)


DataDir = str | DataFolder


def read_table(spark: SparkSession, data_dir: DataDir, table: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    return (
        spark.read.schema(schema)
        .parquet(_resolve_table_path(spark, data_dir, table))
        .select(schema.names)
    )


def read_if_current(
    spark: SparkSession, data_dir: DataDir, table: str, get_origin: Callable[[], str]
) -> DataFrame | None:
    """Read a derived warehouse table if it is complete and its lineage matches `get_origin()`, else return None."""
    stages_dir = data_dir.stages if isinstance(data_dir, DataFolder) else None
    path = f"{stages_dir or data_dir}/{table}"
    if warehouse.is_complete(spark, path) and warehouse.is_current(
        spark, path, get_origin()
    ):
        return spark.read.parquet(path)
    return None


def stream_table(
    spark: SparkSession,
    data_dir: DataDir,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source rejects a single-file path but accepts a glob, which also matches a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def _resolve_table_path(spark: SparkSession, data_dir: DataDir, table: str) -> str:
    override = data_dir.chosen_as(table) if isinstance(data_dir, DataFolder) else None
    if override and (override.startswith("/") or ":/" in override):
        return override
    parquet_path = f"{data_dir}/{override or table}.parquet"
    if not (override or table in _WAREHOUSE_TABLES) or files.exists(
        spark, parquet_path
    ):
        return parquet_path
    warehouse_path = f"{data_dir}/{override or _WAREHOUSE_TABLES[table]}"
    return (
        warehouse_path if warehouse.is_complete(spark, warehouse_path) else parquet_path
    )
