"""Data quality checks for transaction issues that would distort features, ID joins or scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import is_labeled
from tillwatch.models.encoding import CategoricalTerms
from tillwatch.models.fraud import FRAUD_CATEGORICAL_INPUTS, FraudModel
from tillwatch.schemas import COLUMN_LISTING_SCHEMA, TRANSACTION_COLUMNS
from tillwatch.sources.small_tables import create_small_dataframe


def run_quality_checks(transactions: DataFrame, model: FraudModel) -> DataFrame:
    """Return the failed row count for each check. A categorical value is unknown if the model has no term for it."""
    return _run_row_level_checks(transactions, model).unionByName(
        _run_cross_row_checks(transactions)
    )


def _run_row_level_checks(df: DataFrame, model: FraudModel) -> DataFrame:
    violations = {
        f"null_{column}": F.col(column).isNull() for column in TRANSACTION_COLUMNS
    }
    violations["amount_not_positive"] = F.col("transaction_amount") <= 0
    violations["flag_not_binary"] = F.col("fraud_flag").isNotNull() & ~is_labeled()
    terms_by_column = {
        category.column: category for category in model.encoding.categories
    }
    for column in FRAUD_CATEGORICAL_INPUTS:
        df, category_index = terms_by_column.get(
            column, CategoricalTerms(column, ())
        ).locate(df)
        violations[f"unknown_{column}"] = F.col(column).isNotNull() & (
            category_index == 0
        )
    return _summarize_checks(
        df,
        F.count("*"),
        {name: F.count_if(condition) for name, condition in violations.items()},
    )


def _run_cross_row_checks(df: DataFrame) -> DataFrame:
    counts_by_id = (
        df.groupBy(*TRANSACTION_COLUMNS)
        .count()
        .groupBy("transaction_id")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
    )
    rows_with_id = F.when(F.col("transaction_id").isNotNull(), F.col("rows"))
    failure_counts = {
        "repeated_row": F.sum(F.col("rows") - F.col("variants")),
        "shared_id": F.sum(F.when(F.col("rows") > 1, rows_with_id)),
        "conflicting_id": F.sum(F.when(F.col("variants") > 1, rows_with_id)),
    }
    return _summarize_checks(counts_by_id, F.sum("rows"), failure_counts)


def _summarize_checks(
    df: DataFrame, total: Column, failure_counts: dict[str, Column]
) -> DataFrame:
    counts = df.agg(
        *[
            F.zeroifnull(count).alias(name)
            for name, count in {"total_rows": total, **failure_counts}.items()
        ]
    )
    checks = counts.unpivot(
        "total_rows", list(failure_counts), "check_name", "failed_rows"
    )
    return checks.select("check_name", "failed_rows", "total_rows")


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: position, name, type, null and distinct counts, and numeric or timestamp range."""
    supported_types = ("string", "bigint", "double", "timestamp")
    types = [dtype if dtype in supported_types else "string" for _, dtype in df.dtypes]
    value_structs = [
        F.struct(
            F.lit(position).alias("position"),
            *[
                (F.col(f"_{position}") if col_type == dtype else F.lit(None))
                .cast(dtype)
                .alias(dtype)
                for dtype in supported_types
            ],
        )
        for position, col_type in enumerate(types, 1)
    ]
    unpivoted = df.toDF(
        *[f"_{position}" for position in range(1, len(types) + 1)]
    ).select(F.inline(F.array(*value_structs)))
    numeric_value = F.coalesce("double", F.col("bigint").cast("double"))
    is_null = F.isnull("string") & numeric_value.isNull() & F.isnull("timestamp")
    stats = (
        unpivoted.groupBy("position", *supported_types)
        .count()
        .groupBy("position")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("null_values"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("timestamp").alias("min_time"),
            F.max("timestamp").alias("max_time"),
        )
    )
    columns = [
        (position, name, dtype.upper())
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    profile = create_small_dataframe(
        df.sparkSession, columns, COLUMN_LISTING_SCHEMA
    ).join(stats, "position", "left")
    return profile.fillna(0, ["null_values", "distinct_values"])
