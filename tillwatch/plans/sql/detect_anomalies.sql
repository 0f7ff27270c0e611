SELECT transaction_id, product_id, product_name, product_category, store_location, transaction_amount,
    return_reason, timestamp, fraud_flag, centroid_id, normalized_distance,
    contamination_threshold AS threshold, true AS is_anomaly
FROM $normalized_history
WHERE normalized_distance > contamination_threshold
