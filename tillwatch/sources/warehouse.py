"""The catalog namespace where jobs store their tables and models."""

import hashlib
import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import utc_day
from tillwatch.sources import files
from tillwatch.sources.scratch import new_scratch_path

# Tables shared by multiple jobs.
TRANSACTIONS = "transactions"
REJECTED_LINES = "rejected_lines"
FEATURES = "features"
KMEANS_SCORED = "kmeans_scored"
HYBRID_DETECTION = "hybrid_detection"
FRAUD_MODEL = "fraud_model"
FRAUD_MODEL_METRICS = "fraud_model_metrics"
ANOMALY_MODEL = "anomaly_model"
MERGED_TRANSACTIONS = "merged_transactions"

# Target transactions per daily partition, used to choose the bucket count. Roughly one typical Parquet file.
PARTITION_ROWS = 2_000_000

# Tables are long-lived and rewritten, which justifies stronger compression than Spark's default.
TABLE_OPTIONS = {"compression": "zstd"}

# Stored inside the table directory, so overwriting the table also removes its lineage marker.
_LINEAGE_MARKER = "_built_from"


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits or underscores"
        )
    return name.lower()


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return True if the table has a `_SUCCESS` marker. Partial output from a failed write doesn't count."""
    return files.exists(spark, f"{table_path}/_SUCCESS")


def compute_digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def get_source_version(df: DataFrame) -> str:
    """Return a fingerprint of file metadata that changes whenever a source table of `df` is written to.

    A non-empty DataFrame with no input files gets a new version on every call, since changes cannot be detected.
    """
    data_files = sorted(unquote(name) for name in df.inputFiles())
    if not data_files and not df.isEmpty():
        return uuid.uuid4().hex

    def get_version_file(path: str) -> str:
        """Map Spark part files, whose names are never reused, to `_SUCCESS`. Other files may change, so keep their path."""
        return re.sub(
            r"(/[^/=]+=[^/]*)*/part-\d+-[0-9a-f-]{36}[^/]*$", "/_SUCCESS", path
        )

    file_stats = [
        files.get_size_and_mtime(df.sparkSession, path)
        for path in sorted(set(map(get_version_file, data_files)))
    ]
    return compute_digest(
        [re.sub("^file:/+", "/", name) for name in data_files], file_stats
    )


def is_current(spark: SparkSession, table_path: str, origin: str) -> bool:
    """Return True if the table is complete and its lineage marker matches `origin`."""
    return files.read_text(spark, f"{table_path}/{_LINEAGE_MARKER}") == origin


@dataclass
class Warehouse:
    """A catalog namespace whose Parquet tables are stored in subdirectories of `location`.

    Tables that are updated in place are partitioned into periods of `partition_days` days, into
    `key_buckets` hash buckets, or both. An update rewrites whole partitions, so they should be small.
    If `key_buckets` is 0, the first job derives the bucket count from the size of its history.
    """

    spark: SparkSession
    namespace: str
    location: str
    partition_days: int = 1
    key_buckets: int = 0

    def __post_init__(self) -> None:
        # Qualify the path, because the catalog and the file system resolve relative paths differently.
        self.location = files.qualify_path(self.spark, self.location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage, for runs whose tables need not persist."""
        return cls(
            spark, f"tillwatch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def sized_for(self, transactions: DataFrame) -> "Warehouse":
        """Return this warehouse with a bucket count sized for `transactions`. The first count is persisted and reused."""
        if self.key_buckets:
            return self
        bucket_count_path = f"{self.location}/_key_buckets"
        if not files.exists(self.spark, bucket_count_path):
            num_rows, num_days = transactions.agg(
                F.count("*"), F.count_distinct(utc_day("timestamp"))
            ).first()
            num_buckets = math.ceil(
                num_rows / max(num_days, 1) * self.partition_days / PARTITION_ROWS
            )
            files.write_text(self.spark, bucket_count_path, str(max(num_buckets, 1)))
        return replace(
            self, key_buckets=int(files.read_text(self.spark, bucket_count_path))
        )

    def qualified(self, table: str) -> str:
        return f"{_normalize_identifier(self.namespace)}.{_normalize_identifier(table)}"

    def path(self, table: str) -> str:
        return f"{self.location}/{_normalize_identifier(table)}"

    def create_namespace(self) -> bool:
        """Create the namespace if it does not exist. Return True if it was created."""
        name = _normalize_identifier(self.namespace)
        if self.spark.catalog.databaseExists(name):
            return False
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {{location}}",
            location=self.location,
        )
        return True

    def exists(self, table: str) -> bool:
        return is_complete(self.spark, self.path(table))

    def mark_complete(self, table: str, origin: str | None = None) -> None:
        """Write the `_SUCCESS` marker that `exists` checks, as clusters can disable Spark's. Record `origin` if given."""
        if not self.exists(table):
            files.write_text(self.spark, f"{self.path(table)}/_SUCCESS", "")
        if origin:
            files.write_text(
                self.spark, f"{self.path(table)}/{_LINEAGE_MARKER}", origin
            )

    def read(self, table: str) -> DataFrame:
        """Read a table, re-registering it if it is missing from the catalog, as happens without a metastore."""
        qualified_name = self.qualified(table)
        catalog = self.spark.catalog
        if not catalog.tableExists(qualified_name) and self.exists(table):
            self.create_namespace()
            catalog.createTable(qualified_name, path=self.path(table), source="parquet")
            if any(
                column.isPartition for column in catalog.listColumns(qualified_name)
            ):
                catalog.recoverPartitions(qualified_name)
        return self.spark.table(qualified_name)

    def replace(
        self, table: str, df: DataFrame, origin: str | None = None, **options: str
    ) -> DataFrame:
        """Create or replace a table and return it as stored. `origin` is a fingerprint of all inputs to `df`."""
        self.create_namespace()
        writer = df.write.options(**TABLE_OPTIONS | options)
        writer.saveAsTable(
            self.qualified(table),
            format="parquet",
            mode="overwrite",
            path=self.path(table),
        )
        self.mark_complete(table, origin)
        return self.spark.table(self.qualified(table))

    def origin(self, table: str) -> str | None:
        return files.read_text(self.spark, f"{self.path(table)}/{_LINEAGE_MARKER}")

    def renew(
        self, table: str, origin: str, build_fn: Callable[[], DataFrame], **options: str
    ) -> bool:
        """Rebuild a table unless its lineage marker matches `origin`. Return True if it was rebuilt."""
        is_stale = self.origin(table) != origin
        if is_stale:
            self.replace(table, build_fn(), origin, **options)
        return is_stale

    def append_new(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate on `key` and append only rows whose key is not yet in the table, so the call is idempotent."""
        df = df.dropDuplicates([key])
        if not self.exists(table):
            return self.replace(table, df)
        new_df = df.join(self.read(table), key, "left_anti")
        new_df.write.saveAsTable(self.qualified(table), format="parquet", mode="append")
        return self.spark.table(self.qualified(table))
