SELECT transaction_id, timestamp, product_id, product_name, product_category, store_location, transaction_amount,
    return_reason, fraud_flag, predicted_fraud_flag, fraud_prob, anomaly_score, hybrid_risk_label
FROM $scored_history
