"""Drift detection for model inputs, using the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwatch.operators.ranking import with_running_total
from tillwatch.operators.skew import lookup_join
from tillwatch.sizing import materialize_groups, estimate_task_count
from tillwatch.sources.scratch import materialize

CATEGORICAL_INPUTS = (
    "product_category",
    "store_location",
    "return_reason",
    "is_return",
)
NUMERIC_INPUTS = (
    "product_id",
    "transaction_amount",
    "txn_30d",
    "returns_30d",
    "avg_price_30d",
)

_NUMERIC_BINS = 10
_DECIMALS = 6
_VALUE_TYPES = ("string", "long", "double")


def input_drift(
    df: DataFrame,
    is_new: Column,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
    numeric_cols: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """Compute each input's PSI for new rows against the rest (the baseline). Retrain if it exceeds about 0.25.

    Categorical inputs get one bin per value. Numeric inputs are rounded to six decimals and binned by the exact
    baseline deciles. Nulls get their own bin. Each observed bin is smoothed by adding 0.5 to both populations to
    avoid zero counts. The PSI is null if either population is empty.
    """

    def build_input_struct(name: str) -> Column:
        # Store integers separately, as casting large IDs to double loses precision.
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        value_type = (
            "string"
            if name in categorical_cols
            else "long" if is_integral else "double"
        )
        value = F.round(name, _DECIMALS) if value_type == "double" else F.col(name)
        fields = [
            (value if field_type == value_type else F.lit(None))
            .cast(field_type)
            .alias(field_type)
            for field_type in _VALUE_TYPES
        ]
        return F.struct(F.lit(name).alias("input_name"), *fields)

    def count_values(inputs: DataFrame) -> DataFrame:
        return (
            inputs.select(
                "_is_new",
                F.inline(
                    F.array(
                        *map(build_input_struct, [*categorical_cols, *numeric_cols])
                    )
                ),
            )
            .groupBy("input_name", *_VALUE_TYPES)
            .agg(
                F.count_if(~F.col("_is_new")).alias("old"),
                F.count_if("_is_new").alias("new"),
            )
        )

    is_numeric = F.isnotnull("long") | F.isnotnull("double")
    is_null = F.isnull("string") & ~is_numeric
    input_cols = dict.fromkeys([*categorical_cols, *numeric_cols])
    counts = materialize_groups(
        df.select(is_new.alias("_is_new"), *input_cols), count_values
    )
    populations = ("old", "new")
    totals = materialize(
        counts.groupBy("input_name").agg(
            *[
                F.sum(population).alias(f"{population}_rows")
                for population in populations
            ],
            *[
                F.sum(F.when(is_null, F.col(population)).otherwise(0)).alias(
                    f"{population}_nulls"
                )
                for population in populations
            ],
        )
    )

    # A value exceeds the k-th decile iff it exceeds k tenths of the baseline values, so bin edges aren't needed.
    numeric_counts = counts.filter(is_numeric)
    ranked = with_running_total(
        numeric_counts,
        "_up_to",
        F.col("old"),
        ["long", "double"],
        ["input_name"],
        estimate_task_count(numeric_counts),
    )
    raw_decile = F.expr(
        f"{_NUMERIC_BINS} * (_up_to - old) div greatest(old_rows - old_nulls, 1)"
    )
    decile = F.least(raw_decile, F.lit(_NUMERIC_BINS - 1)).cast("string")
    numeric_bins = lookup_join(ranked, totals, ["input_name"]).select(
        "input_name", decile.alias("bin"), *populations
    )
    non_numeric_bins = counts.filter(~is_numeric).select(
        "input_name", F.col("string").alias("bin"), *populations
    )
    smoothed_bins = (
        numeric_bins.union(non_numeric_bins)
        .groupBy("input_name", "bin")
        .agg(
            *[(F.sum(population) + 0.5).alias(population) for population in populations]
        )
    )

    # Each population's proportions sum to 1, so their denominators cancel out of the logarithm.
    new_mean, old_mean = (
        F.expr(f"sum({population} * ln(new / old)) / sum({population})")
        for population in ("new", "old")
    )
    psi_by_input = smoothed_bins.groupBy("input_name").agg(
        F.count("*").alias("bins"), (new_mean - old_mean).alias("_index")
    )
    input_names = df.sparkSession.tvf.explode(
        F.lit([*categorical_cols, *numeric_cols])
    ).toDF("input_name")
    summary = input_names.join(
        totals.join(psi_by_input, "input_name"), "input_name", "left"
    ).fillna(0)
    psi = F.expr("if(old_rows > 0 AND new_rows > 0, _index, NULL)")
    return summary.withColumn("stability_index", psi).drop("_index")
