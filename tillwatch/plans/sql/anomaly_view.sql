SELECT product_id, transaction_amount, return_reason, fraud_flag, anomaly_score, hybrid_risk_label,
    anomaly_score > 3 AS is_anomaly
FROM $scored_history
