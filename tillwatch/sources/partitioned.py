"""Incrementally updated warehouse tables. Each assumes a single writer.

They are ordinary partitioned Parquet tables. Writes are idempotent: replaying a batch or update, as a
stream does after a failure, leaves the same rows as writing it once.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sizing import small_tasks
from tillwatch.sources import files
from tillwatch.sources.packing import rebalance_packed
from tillwatch.sources.small_tables import collect_at_most, create_small_dataframe
from tillwatch.sources.warehouse import TABLE_OPTIONS, Warehouse

MAX_PARTITIONS = 1_000_000

# Compact partitions once their file count exceeds two per partition plus one per this many rows.
_ROWS_PER_SMALL_FILE = 10_000

# Sentinel period for rows with a null date.
_UNDATED = -(2**31) + 1

# Integer partition expressions, keyed by column names that encode how they are computed.
Layout = dict[str, Column]

# The partitions to overwrite, as directory names, and their new contents. An optional third item holds rows retained
# by filtering those same partitions. They are already co-located, so they skip the shuffle.
PartitionRewrite = tuple[list[str], DataFrame] | tuple[list[str], DataFrame, DataFrame]


def partition_by_period(date_col: Column, period_days: int) -> Layout:
    return {
        f"period_{period_days}d": F.coalesce(
            F.floor(F.unix_date(date_col) / period_days).cast("int"), F.lit(_UNDATED)
        )
    }


def partition_by_hash(key: str, num_buckets: int) -> Layout:
    return {
        f"bucket_of_{num_buckets}": F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast(
            "int"
        )
    }


def new_update_id() -> str:
    """Generate a unique ID for an update that is already idempotent and needs no replay protection."""
    return f"delivery-{uuid.uuid4().hex}"


class _PartitionedTable:
    """Base class that creates the table if missing and registers it and all its partitions in the catalog."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_columns: Sequence[str],
    ):
        self._spark = warehouse.spark
        self._name = warehouse.qualified(name)
        self._path = warehouse.path(name)
        self._journal = f"{warehouse.location}/_journals/{name}"
        self._schema = schema

        partition_ddl = ", ".join(f"{column} INT" for column in partition_columns)
        is_new = not warehouse.exists(name)
        if is_new and not files.exists(self._spark, f"{self._journal}/partitioning"):
            files.write_text(
                self._spark, f"{self._journal}/partitioning", partition_ddl
            )
        if (
            files.read_text(self._spark, f"{self._journal}/partitioning")
            != partition_ddl
        ):
            raise ValueError(
                f"{self._name} exists, but is not partitioned by {partition_ddl}"
            )
        if is_new:
            self._fill()
            warehouse.mark_complete(name)

        warehouse.create_namespace()
        if not self._spark.catalog.tableExists(self._name):
            self._spark.sql(
                f"CREATE TABLE {self._name} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({partition_ddl}) LOCATION {{path}}",
                path=self._path,
            )
        self._spark.catalog.recoverPartitions(self._name)

    def _fill(self) -> None:
        """Write the initial rows of a new table, if any."""

    def _register(self, partitions: Sequence[str]) -> None:
        partition_specs = " ".join(
            f"PARTITION ({partition.replace('/', ', ')})" for partition in partitions
        )
        if partition_specs:
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
        self._spark.catalog.refreshTable(self._name)


class BatchLog(_PartitionedTable):
    """An append-only streaming sink with one partition per micro-batch. `initial` seeds a new table as batch -1."""

    INITIAL_BATCH = -1

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        initial: Callable[[], DataFrame] | None = None,
    ):
        self._initial = initial
        super().__init__(warehouse, name, schema, ["batch_id"])

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only `batch_id` if given."""
        df = self._spark.table(self._name)
        return (
            df if batch_id is None else df.filter(F.col("batch_id") == batch_id)
        ).select(self._schema.names)

    def last_batch_id(self) -> int | None:
        """Return the highest ID of any non-empty batch."""
        return self._spark.table(self._name).agg(F.max("batch_id")).first()[0]

    def append(self, batch_id: int, df: DataFrame) -> None:
        self._write(batch_id, df)
        self._register([f"batch_id={batch_id}"])

    def _fill(self) -> None:
        if self._initial:
            self._write(self.INITIAL_BATCH, self._initial())

    def _write(self, batch_id: int, df: DataFrame) -> None:
        df.select(self._schema.names).write.parquet(
            f"{self._path}/batch_id={batch_id}", mode="overwrite"
        )


class UpdatableTable(_PartitionedTable):
    """A table updated by overwriting the affected partitions. `initial` seeds it if it does not exist yet.

    Spark's multi-partition overwrite is not atomic, so new rows are staged first, and an interrupted
    update is recovered from staging before the table is used. Spark overwrites each partition with its
    smallest staged file and the remaining files are moved into place, so most rows are written only once.

    `finish` adds row-level derived columns. It is applied to new rows after the shuffle, so those columns are
    not shuffled. `order` lists clustering columns. When it is set, new rows are shuffled in compressed
    blocks and sorted by those columns within each file.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        layout: Layout,
        initial: Callable[[], DataFrame] | None = None,
        finish: Callable[[DataFrame], DataFrame] | None = None,
        order: Sequence[str] = (),
    ):
        self._layout = layout
        self._initial = initial
        self._finish = finish
        self._order = order
        super().__init__(warehouse, name, schema, list(layout))
        self._publish_staged()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._spark.table(self._name)
        return (df if partitions is None else self._only(df, partitions)).select(
            self._schema.names
        )

    def read_from(self, start_df: DataFrame) -> DataFrame:
        """Read from the period of the single row in `start_df` onward. The layout must be `partition_by_period` only."""
        ((partition_column, period_expr),) = self._layout.items()
        (start_period,) = start_df.select(period_expr).first()
        partition_filter = (
            F.col(partition_column) >= start_period
            if start_period != _UNDATED
            else F.lit(False)
        )
        return (
            self._spark.table(self._name)
            .filter(partition_filter)
            .select(self._schema.names)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Compute the target partitions of `df`, which needs only the columns that the layout references."""
        return self.partitions_named(df.withColumns(self._layout))

    def partitions_named(self, df: DataFrame) -> list[str]:
        """List the distinct partitions in the existing partition columns of `df`."""
        partitions_df = df.select(self._folder()).distinct()
        return sorted(
            partition
            for (partition,) in collect_at_most(
                partitions_df, MAX_PARTITIONS, "partitions"
            )
        )

    def locate(self, column: str, df: DataFrame | None = None) -> DataFrame:
        """Select `column` and the partition columns for the stored rows, or for the incoming `df` if given."""
        partitioned_df = (
            self._spark.table(self._name)
            if df is None
            else df.withColumns(self._layout)
        )
        return partitioned_df.select(column, *self._layout)

    def update(
        self, update_id: str | int, plan_rewrite: Callable[[], PartitionRewrite]
    ) -> list[str]:
        """Apply the planned rewrite unless `update_id` is already committed. Return the affected partitions."""
        self._publish_staged()
        if not files.exists(self._spark, self._receipt(update_id)):
            partitions, df, *retained_dfs = plan_rewrite()
            df = self._arranged(self._only(df.withColumns(self._layout), partitions))
            self._write(
                (
                    df.unionByName(self._carried_over(*retained_dfs, partitions))
                    if retained_dfs
                    else df
                ),
                self._staging,
            )
            files.write_text(
                self._spark,
                f"{self._staging}/_update",
                json.dumps([update_id, partitions]),
            )
            self._publish_staged()
        return json.loads(files.read_text(self._spark, self._receipt(update_id)))

    def merge(
        self,
        update_id: str | int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` applied to the union of their rows and `updates_df`."""

        def plan_rewrite() -> PartitionRewrite:
            partitions = self.partitions_of(updates_df)
            return partitions, merge_fn(
                self.read(partitions).unionByName(updates_df, allowMissingColumns=True)
            )

        self.update(update_id, plan_rewrite)

    @property
    def _staging(self) -> str:
        return f"{self._journal}/staged"

    def _receipt(self, update_id: str | int) -> str:
        return f"{self._journal}/done/{update_id}"

    def _folder(self) -> Column:
        return F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                for name in self._layout
            ],
        )

    def _only(self, df: DataFrame, partitions: Sequence[str]) -> DataFrame:
        return df.filter(self._folder().isin(list(partitions)))

    def _fill(self) -> None:
        if self._initial:
            self._write(
                self._arranged(self._initial().withColumns(self._layout)), self._path
            )
            # An empty table still needs one data file, or it would have neither a schema nor a version.
            if not files.glob_status(self._spark, f"{self._path}/*=*"):
                self._empty("/".join(f"{name}=0" for name in self._layout))

    def _empty(self, partition: str) -> None:
        create_small_dataframe(self._spark, [], self._schema).write.parquet(
            f"{self._path}/{partition}", "overwrite"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing produces a few large files per partition and splits skewed partitions across tasks.
        partition_columns = list(self._layout)
        rebalanced_df = (
            rebalance_packed(df, partition_columns, self._order)
            if self._order
            else df.hint("rebalance", *partition_columns)
        )
        return (self._finish(rebalanced_df) if self._finish else rebalanced_df).select(
            *self._schema.names, *self._layout
        )

    def _carried_over(
        self, retained_df: DataFrame, partitions: Sequence[str]
    ) -> DataFrame:
        """Prepare retained rows for writing. Each update adds files, so compact them once there are too many."""
        existing_df = self.read(partitions)
        partitioned_df = retained_df.select(self._schema.names).withColumns(
            self._layout
        )
        excess_files = len(existing_df.inputFiles()) - 2 * len(partitions)
        needs_compaction = (
            excess_files > 0
            and excess_files > existing_df.count() / _ROWS_PER_SMALL_FILE
        )
        return (
            partitioned_df.hint("rebalance", *self._layout)
            if needs_compaction
            else partitioned_df
        )

    def _write(self, df: DataFrame, path: str, overwrite_mode: str = "static") -> None:
        writer = df.sortWithinPartitions(*self._layout, *self._order).write.options(
            **TABLE_OPTIONS
        )
        with small_tasks(df.sparkSession):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                path, "overwrite", list(self._layout)
            )

    def _overwrite(
        self, partitions: Sequence[str], file_by_partition: Mapping[str, str]
    ) -> None:
        """Overwrite each partition with its given staged file, or truncate it if it has none."""
        if file_by_partition:
            reader = self._spark.read.schema(self._schema).option(
                "basePath", self._staging
            )
            paths = [
                f"{self._staging}/{partition}/{filename}"
                for partition, filename in file_by_partition.items()
            ]
            self._write(reader.parquet(*paths), self._path, "dynamic")
        for empty_partition in set(partitions).difference(file_by_partition):
            if files.exists(self._spark, f"{self._path}/{empty_partition}"):
                self._empty(empty_partition)
        self._register(list(file_by_partition))

    def _publish_staged(self) -> None:
        manifest = files.read_text(self._spark, f"{self._staging}/_update")
        if manifest is None:
            return
        update_id, partitions = json.loads(manifest)
        if files.exists(self._spark, self._receipt(update_id)):
            return
        staged_files = {
            partition: files.parquet_files_by_size(
                self._spark, f"{self._staging}/{partition}"
            )
            for partition in partitions
        }
        # Overwrite only once: a moved file is no longer in staging, so a second overwrite would lose its data.
        if not files.exists(self._spark, f"{self._staging}/_overwritten"):
            self._overwrite(
                partitions,
                {
                    partition: filenames[0]
                    for partition, filenames in staged_files.items()
                    if filenames
                },
            )
            files.touch(self._spark, f"{self._staging}/_overwritten")
        for partition, filenames in staged_files.items():
            for filename in filenames[1:]:
                files.move(
                    self._spark,
                    f"{self._staging}/{partition}/{filename}",
                    f"{self._path}/{partition}/{filename}",
                )
        self._spark.catalog.refreshTable(self._name)
        # Bump the table version even if the update changed no rows.
        files.touch(self._spark, f"{self._path}/_SUCCESS")
        files.write_text(self._spark, self._receipt(update_id), json.dumps(partitions))
