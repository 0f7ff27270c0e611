SELECT transaction_id, product_id, product_name, product_category, store_location, transaction_amount,
    return_reason, timestamp, fraud_flag, centroid_id, anomaly_score, sigma_threshold AS threshold
FROM $normalized_history
WHERE anomaly_score > sigma_threshold
