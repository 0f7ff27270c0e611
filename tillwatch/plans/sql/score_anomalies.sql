SELECT transaction_id, product_id, product_name, product_category, store_location, transaction_amount,
    return_reason, timestamp, fraud_flag, txn_30d, returns_30d, avg_price_30d, is_return, centroid_id, anomaly_score
FROM $scored_history
