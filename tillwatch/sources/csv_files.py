"""CSV I/O: raw line ingestion and lossless export."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillwatch.schemas import build_schema
from tillwatch.sources import files

logger = logging.getLogger(__name__)

# RFC 4180 quoting with microsecond UTC timestamps. Spark's defaults would trim whitespace and truncate timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_FILE = 1_000_000

_LINE_SCHEMA = build_schema(line=StringType())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as (`file_name`, `line`) rows. Large files are split across tasks."""
    return _with_file_name(spark.read.schema(_LINE_SCHEMA).text(path))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an arbitrary file at `path`, or None if all files are empty."""
    first_row = (
        spark.read.schema(_LINE_SCHEMA)
        .text(path)
        .filter("_metadata.file_block_start = 0")
        .first()
    )
    return first_row.line if first_row else None


def report_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Log and return the names of CSV files in `path` that Spark ignores because they start with `_` or `.`."""
    names = sorted(
        status.getPath().getName()
        for status in files.glob_status(spark, f"{path}/[._]*.[cC][sS][vV]")
    )
    for name in names:
        logger.warning("%s/%s is hidden by its name and will not be loaded", path, name)
    return names


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in `folder` with the same schema as `read_lines`, processing each file once."""
    reader = spark.readStream.schema(_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(folder))


def _with_file_name(lines_df: DataFrame) -> DataFrame:
    # Spark reports URI-encoded file names. Escape plus signs so that url_decode doesn't turn them into spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines_df.select(file_name.alias("file_name"), "line")


def read_inferred(
    spark: SparkSession, path: str, required_schema: StructType
) -> DataFrame:
    """Read CSV files with headers, using the declared types for required columns and inferring the rest."""
    options = {
        "header": True,
        "escape": '"',
        "timeZone": "UTC",
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    inferred_schema = spark.read.options(**options, inferSchema=True).csv(path).schema
    schema = StructType(
        [
            (
                required_schema[field.name]
                if field.name in required_schema.names
                else field
            )
            for field in inferred_schema
        ]
    )
    extra_columns = [name for name in schema.names if name not in required_schema.names]
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(path)
        .select(*required_schema.names, *extra_columns)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with a CSV export, preserving row order. Nulls become empty fields and empty strings `""`."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        folder, mode="overwrite"
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export from `write_csv`, round-tripping all values exactly."""
    # By default, Spark also reads `""` as null. A random null sentinel keeps empty strings distinct from nulls.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(folder)
    )
