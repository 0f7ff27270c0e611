"""Helpers for moving small, bounded tables between Spark and the driver: model parameters, chart axes, logs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ValueError rather than truncate if there are more than `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return rows


def collect_as_literal(scalar_df: DataFrame) -> Column:
    """Eagerly evaluate a single-row, single-column aggregate and return its value as a literal column."""
    (value,) = scalar_df.first()
    return F.lit(value).cast(scalar_df.schema[0].dataType)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, so the data is embedded in the query plan and needs no Python workers."""
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
