SELECT transaction_id, product_id, product_name, product_category, store_location, transaction_amount,
    return_reason, timestamp, fraud_flag, txn_30d, returns_30d, avg_price_30d,
    predicted_fraud_flag, fraud_prob, centroid_id, anomaly_score, hybrid_risk_label, risk_bucket
FROM $scored_history
