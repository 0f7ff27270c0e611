SELECT product_id, store_location, count(*) AS suspicious_returns
FROM labeled_transactions
WHERE anomaly_type = 'Return goFraud'
GROUP BY ALL
