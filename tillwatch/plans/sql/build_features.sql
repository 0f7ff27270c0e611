SELECT product_id, transaction_id, product_name, product_category, store_location, transaction_amount,
    return_reason, timestamp, txn_30d, returns_30d, avg_price_30d, fraud_flag, anomaly_type
FROM $history_features
