"""Refund totals and the losses attributable to fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import to_cents
from tillwatch.functions.dates import utc_month
from tillwatch.functions.literals import constant_array
from tillwatch.functions.outcomes import is_fraud, was_returned
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules

# Aggregation levels, indexed by Spark's grouping ID for a cube over store and month.
_LEVELS = ("store_month", "store", "month", "total")


def refund_losses(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate refunds (returns with a positive amount) by store and month, with subtotals and a grand total.

    `expected_loss` weights each amount by its fraud probability. Known fraud counts as `caught_loss` if it raised an
    alert and as `missed_loss` otherwise. `level` distinguishes subtotals from groups with a null store or month.
    """

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, to_cents()).otherwise(0.0)) / 100

    refunds = scored.filter(was_returned() & (F.col("transaction_amount") > 0))
    totals = (
        refunds.withColumn("month", utc_month("timestamp"))
        .groupBy("store_location", "month")
        .agg(
            F.count("*").alias("refunds"),
            sum_amount_if(F.lit(True)).alias("refunded_amount"),
            F.sum(F.col("transaction_amount") * F.col("fraud_prob")).alias(
                "expected_loss"
            ),
            sum_amount_if(is_fraud() & rules.is_alert()).alias("caught_loss"),
            sum_amount_if(is_fraud() & ~rules.is_alert()).alias("missed_loss"),
        )
    )
    level = constant_array(_LEVELS, "string")[F.grouping_id().cast("int")].alias(
        "level"
    )
    cube = totals.cube("store_location", "month").agg(
        level, *[F.sum(name).alias(name) for name in totals.columns[2:]]
    )
    return cube.select("level", *totals.columns)
