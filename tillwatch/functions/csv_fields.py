"""Strict CSV field parsing.

Spark's CSV reader repairs malformed quoting and accepts values such as `1e3`, `NaN` or `+7`. To
quarantine such lines, the raw text must be validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Accepted format for each non-string type.
_TYPE_PATTERNS = {
    IntegerType(): r"-?[0-9]+",
    LongType(): r"-?[0-9]+",
    DoubleType(): r"-?[0-9]+(\.[0-9]+)?",
    TimestampType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into fields, keeping quotes. Return null for malformed quoting or a wrong field count."""
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{num_fields}}}\z"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field. Return null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, returning null if it is malformed or out of range. Timestamps are parsed as UTC."""
    if data_type == StringType():
        return text
    cast_input = F.concat(text, F.lit("Z")) if data_type == TimestampType() else text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), cast_input.try_cast(data_type)
    )
