"""Transaction audit findings and the models' detection rates for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.outcomes import has_id
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.operators.skew import lookup_join

# The anomaly_type value for return fraud. The spelling matches the audit data.
RETURN_FRAUD = "Return goFraud"


def findings_by_product_store(
    audits: DataFrame, anomaly_type: str = RETURN_FRAUD
) -> DataFrame:
    """Count exact matches of `anomaly_type` per product and store, sorted by count descending."""
    return (
        audits.filter(F.col("anomaly_type") == anomaly_type)
        .groupBy("product_id", "store_location")
        .agg(F.count("*").alias("suspicious_returns"))
        .orderBy(F.desc("suspicious_returns"), "product_id", "store_location")
    )


def with_findings(df: DataFrame, audits: DataFrame) -> DataFrame:
    """Set `anomaly_type` to the transaction's most frequent finding (smallest on a tie) and add its `audits` count."""
    finding_sort_key = F.when(
        F.col("anomaly_type").isNotNull(), F.struct(-F.col("count"), "anomaly_type")
    )
    findings_by_id = (
        audits.filter(has_id())
        .groupBy("transaction_id", "anomaly_type")
        .count()
        .groupBy("transaction_id")
        .agg(
            F.min(finding_sort_key)["anomaly_type"].alias("anomaly_type"),
            F.sum("count").alias("audits"),
        )
    )
    return lookup_join(
        df.drop("anomaly_type"), findings_by_id, ["transaction_id"]
    ).fillna({"audits": 0})


def detection_by_finding(
    scored: DataFrame, audits: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Count audited IDs flagged by the classifier, the anomaly model, both or neither, per anomaly type."""
    predictions = (
        scored.filter(has_id())
        .groupBy("transaction_id")
        .agg(
            F.bool_or(rules.predicts_fraud()).alias("supervised"),
            F.bool_or(rules.is_anomalous()).alias("anomalous"),
        )
    )
    cases = audits.filter(has_id()).select("transaction_id", "anomaly_type").distinct()
    supervised = F.col("supervised")
    anomalous = F.col("anomalous")
    return (
        cases.join(predictions, "transaction_id", "left")
        .groupBy("anomaly_type")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(supervised & anomalous).alias("both_models"),
            F.count_if(supervised & ~anomalous).alias("supervised_only"),
            F.count_if(~supervised & anomalous).alias("unsupervised_only"),
            F.count_if(~supervised & ~anomalous).alias("missed"),
            F.count_if(supervised.isNull()).alias("not_found"),
            F.try_divide(F.count_if(supervised | anomalous), F.count(supervised)).alias(
                "detection_rate"
            ),
        )
    )
