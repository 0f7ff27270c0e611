"""Parsing and pre-load validation of raw CSV lines from transaction exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillwatch.functions.csv_fields import field_text, split_fields, strict_cast
from tillwatch.functions.literals import constant_array
from tillwatch.schemas import TRANSACTION_SCHEMA, TRANSACTION_COLUMNS

# Values of `fault`, in order of precedence.
BLANK = "blank"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
# File-level fault: the entire file was skipped.
HIDDEN_FILE = "hidden_file"

# Schema inference picks the first type that at least this percentage of a column's values can be cast to.
DETECTION_PERCENT = 90

# Candidate types for schema inference, narrowest first.
_DETECTABLE_TYPES = {
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "TIMESTAMP": TimestampType(),
}


def _column_names() -> Column:
    return constant_array(TRANSACTION_COLUMNS, "string")


def _fields(num_fields: int = len(TRANSACTION_COLUMNS)) -> Column:
    return split_fields(F.col("line"), num_fields)


def parse_with_schema(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `line` into typed `_value_<index>` columns and add `fault`. Set `line` to null for valid rows."""
    text_cols = {
        f"_text_{i}": field_text(F.col("_fields")[i]) for i in range(len(schema))
    }
    value_cols = {
        f"_value_{i}": strict_cast(F.col(f"_text_{i}"), field.dataType)
        for i, field in enumerate(schema)
    }
    has_cast_error = F.lit(False)
    for field, text_col, value_col in zip(schema, text_cols, value_cols):
        if field.dataType != StringType():
            has_cast_error |= F.isnull(value_col) & F.isnotnull(text_col)
    fault = (
        F.when(F.col("line") == "", BLANK)
        .when(F.col("_fields").isNull(), BAD_SHAPE)
        .when(has_cast_error, BAD_VALUE)
    )
    typed = (
        lines.withColumn("_fields", _fields(len(schema)))
        .withColumns(text_cols)
        .withColumns(value_cols)
    )
    validated = typed.withColumn("fault", fault).drop("_fields", *text_cols)
    return validated.withColumn(
        "line", F.when(F.col("fault").isNotNull(), F.col("line"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Apply `parse_with_schema` with the transaction schema and rename the value columns to their field names."""
    rename_map = {f"_value_{i}": name for i, name in enumerate(TRANSACTION_COLUMNS)}
    return parse_with_schema(lines, TRANSACTION_SCHEMA).withColumnsRenamed(rename_map)


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("fault").isNull()).select(
        "file_name", *TRANSACTION_COLUMNS
    )


def drop_headers(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Drop one header line per file, keeping any duplicate headers."""
    is_header = F.transform(_fields(len(column_names)), field_text).eqNullSafe(
        constant_array(column_names, "string")
    )
    headers = lines.filter(is_header)
    headers_to_drop = (
        headers.groupBy("file_name")
        .agg(F.min(F.struct(*lines.columns)).alias("row"))
        .select("row.*")
    )
    return lines.filter(~is_header).union(headers.exceptAll(headers_to_drop))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines of complete files. One header per file is expected; duplicates are rejected."""
    invalid_lines = parsed.filter(F.col("fault").isNotNull()).select(
        "file_name", "line", "fault"
    )
    return drop_headers(invalid_lines, TRANSACTION_COLUMNS)


def _type_counts() -> list[Column]:
    castable_counts = [
        F.count(strict_cast(F.col("text"), data_type)).alias(name)
        for name, data_type in _DETECTABLE_TYPES.items()
    ]
    return [F.count("text").alias("filled_values"), *castable_counts]


def detect_schema(
    lines: DataFrame, column_names: Sequence[str], min_percent: int = DETECTION_PERCENT
) -> StructType:
    """Infer each column's narrowest type matching `min_percent` of its values on well-formed lines, else string."""
    field_values = lines.select(
        F.posexplode(F.transform(_fields(len(column_names)), field_text)).alias(
            "index", "text"
        )
    )
    types = [StringType()] * len(column_names)
    for index, non_null_count, *castable_counts in (
        field_values.dropna().groupBy("index").agg(*_type_counts()).collect()
    ):
        matching_types = (
            data_type
            for data_type, count in zip(_DETECTABLE_TYPES.values(), castable_counts)
            if 100 * count >= min_percent * non_null_count
        )
        types[index] = next(matching_types, StringType())
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(column_names, types)]
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's valid lines and its invalid lines by fault, excluding the header. Requires `line_no`."""
    is_data = F.col("line_no") > 1
    fault = F.col("fault")
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (fault == BLANK)).alias("blank_lines"),
            F.count_if(is_data & (fault == BAD_SHAPE)).alias("bad_shape"),
            F.count_if(is_data & (fault == BAD_VALUE)).alias("bad_value"),
            F.count_if(is_data & fault.isNull()).alias("good_lines"),
            F.min(F.when(is_data & fault.isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )


def detect_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column that matches every value on well-formed data lines."""
    # Replace header and malformed lines with empty fields so that files with no data still appear in the result.
    empty_fields = F.array_repeat(F.lit(""), len(TRANSACTION_COLUMNS))
    fields = F.coalesce(F.when(F.col("line_no") > 1, _fields()), empty_fields)
    counts = (
        lines.select("file_name", F.posexplode(fields).alias("index", "field"))
        .withColumn("text", field_text(F.col("field")))
        .groupBy("file_name", "index")
        .agg(*_type_counts())
    )
    detected_type = F.when(F.col("filled_values") == 0, "STRING")
    for type_name in _DETECTABLE_TYPES:
        detected_type = detected_type.when(
            F.col(type_name) == F.col("filled_values"), type_name
        )
    return counts.select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        _column_names()[F.col("index")].alias("column_name"),
        "filled_values",
        detected_type.otherwise("STRING").alias("detected_type"),
    )
