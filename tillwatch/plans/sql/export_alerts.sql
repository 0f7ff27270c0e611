SELECT transaction_id, timestamp, product_id, product_name, store_location, transaction_amount, return_reason,
    fraud_prob, anomaly_score, risk_bucket, verdict, note
FROM $scored_history LEFT JOIN $review_summary USING (transaction_id)
WHERE is_alert
