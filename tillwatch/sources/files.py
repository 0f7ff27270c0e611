"""Hadoop FileSystem helpers for small marker files on any storage Spark is configured to access."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def glob_status(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop `FileStatus` of each file and folder matching a glob pattern."""
    file_system, hadoop_pattern = locate(spark, pattern)
    return file_system.globStatus(hadoop_pattern) or ()


def parquet_files_by_size(spark: SparkSession, folder: str) -> list[str]:
    """List the Parquet file names in a folder, smallest first. Return an empty list if the folder does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    files_by_size = sorted(
        (status.getLen(), status.getPath().getName()) for status in statuses
    )
    return [name for _, name in files_by_size if name.endswith(".parquet")]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. Raise OSError if the target exists or the rename fails."""
    file_system, hadoop_target = locate(spark, target)
    if file_system.exists(hadoop_target) or not file_system.rename(
        locate(spark, source)[1], hadoop_target
    ):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing to a temporary path and renaming it."""
    file_system, final_path = locate(spark, path)
    temp_path = final_path.suffix(".unfinished")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, final_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a text file, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty marker file, updating its modification time."""
    file_system, hadoop_path = locate(spark, path)
    file_system.create(hadoop_path).close()


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size in bytes and modification time, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()
