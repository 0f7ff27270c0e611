WITH transactions AS $merged_transactions, features AS $window_features
SELECT transaction_id, timestamp, product_id, store_location, transaction_amount, fraud_prob, anomaly_score, risk_bucket
FROM $model_scores
WHERE is_alert
