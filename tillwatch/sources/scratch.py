"""Scratch storage for intermediate results that are read more than once.

Results are written under the shared `spark.checkpoint.dir` directory, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillwatch-", ignore_cleanup_errors=True)


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch directory."""
    return f"{_scoped_scratch_dir.get() or get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch files to a new directory and delete it on exit.

    DataFrames built inside the block must not be used after it. Outside a scope, scratch files are not
    cleaned up, like Spark's own checkpoints.
    """
    scope_dir = new_scratch_path(spark, "scope")
    file_system, hadoop_path = files.locate(spark, scope_dir)
    file_system.mkdirs(hadoop_path)
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch Parquet files and read it back, using `spark` if given.

    Later scans benefit from column pruning, and the planner gets accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Slower to read than `materialize`, but preserves partitioning and ordering."""
    spark_context = df.sparkSession.sparkContext
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(get_shared_scratch_dir(df.sparkSession))
    return df.checkpoint()
