SELECT transaction_id, timestamp, product_id, store_location, transaction_amount, return_reason,
    fraud_prob, anomaly_score, risk_bucket
FROM $scored_history ANTI JOIN alert_reviews USING (transaction_id)
WHERE is_alert
