"""Schemas for the input tables and column lists for the derived tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Concatenate the base schemas and append the columns given as keyword arguments."""
    schema = StructType(
        [field for base_schema in base_schemas for field in base_schema]
    )
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


TRANSACTION_SCHEMA = build_schema(
    transaction_id=StringType(),
    product_id=LongType(),
    product_name=StringType(),
    product_category=StringType(),
    store_location=StringType(),
    transaction_amount=DoubleType(),
    return_reason=StringType(),
    timestamp=TimestampType(),
    fraud_flag=IntegerType(),
)
AUDITED_TRANSACTION_SCHEMA = build_schema(TRANSACTION_SCHEMA, anomaly_type=StringType())
FEED_MESSAGE_SCHEMA = build_schema(
    build_schema(feed_id=LongType(), received_at=TimestampType()), TRANSACTION_SCHEMA
)
CSV_LINE_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)
REVIEW_SCHEMA = build_schema(
    review_id=LongType(),
    transaction_id=StringType(),
    reviewed_at=TimestampType(),
    reviewer=StringType(),
    verdict=StringType(),
    note=StringType(),
)
THRESHOLD_SETTING_SCHEMA = build_schema(
    setting_id=LongType(),
    store_location=StringType(),
    valid_from=TimestampType(),
    fraud_prob_limit=DoubleType(),
    anomaly_score_limit=DoubleType(),
)
RETURN_PROFILE_SCHEMA = build_schema(
    product_id=LongType(),
    return_rate=DoubleType(),
    avg_transaction_amount=DoubleType(),
    days_since_purchase=IntegerType(),
)
FRAUD_MODEL_SCHEMA = build_schema(
    term=StringType(), center=DoubleType(), spread=DoubleType(), weight=DoubleType()
)
ANOMALY_MODEL_SCHEMA = build_schema(
    centroid_id=LongType(),
    term=StringType(),
    center=DoubleType(),
    spread=DoubleType(),
    coordinate=DoubleType(),
)

LOADED_TRANSACTION_SCHEMA = build_schema(
    build_schema(file_name=StringType()), TRANSACTION_SCHEMA
)
MERGED_TRANSACTION_SCHEMA = build_schema(
    TRANSACTION_SCHEMA,
    feed_id=LongType(),
    received_at=TimestampType(),
    origin=StringType(),
)
REJECTED_LINE_SCHEMA = build_schema(
    file_name=StringType(), line=StringType(), fault=StringType()
)
COLUMN_LISTING_SCHEMA = build_schema(
    position=IntegerType(), column_name=StringType(), detected_type=StringType()
)
LOAD_DESCRIPTION_SCHEMA = build_schema(
    COLUMN_LISTING_SCHEMA,
    table_rows=LongType(),
    rejected_lines=LongType(),
    null_values=LongType(),
    distinct_values=LongType(),
    min_number=DoubleType(),
    max_number=DoubleType(),
    min_time=TimestampType(),
    max_time=TimestampType(),
)
FEATURES_SCHEMA = build_schema(
    txn_30d=LongType(), returns_30d=LongType(), avg_price_30d=DoubleType()
)
SCORES_SCHEMA = build_schema(
    fraud_prob=DoubleType(),
    anomaly_score=DoubleType(),
    hybrid_risk_label=StringType(),
    risk_bucket=StringType(),
)

TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)
WINDOW_FEATURES = tuple(FEATURES_SCHEMA.names)
FEATURE_TABLE_COLUMNS = (
    "product_id",
    "transaction_id",
    "product_name",
    "product_category",
    "store_location",
    "transaction_amount",
    "return_reason",
    "timestamp",
    *WINDOW_FEATURES,
    "fraud_flag",
    "anomaly_type",
)
PREDICTION_COLUMNS = ("predicted_fraud_flag", "predicted_fraud_flag_probs")
HYBRID_TABLE_COLUMNS = (
    *FEATURE_TABLE_COLUMNS,
    *PREDICTION_COLUMNS,
    "anomaly_score",
    "hybrid_risk_label",
    "risk_bucket",
)
