SELECT centroid_id,
    count(row_id) AS transactions,
    avg(anomaly_score) AS avg_anomaly_score,
    max(anomaly_score) AS max_anomaly_score,
    avg(transaction_amount) AS avg_amount,
    avg(is_return) AS return_share,
    avg((anomaly_score > 3)::INT) AS anomaly_share,
    avg(fraud_flag) FILTER (fraud_flag IN (0, 1)) AS fraud_rate
FROM (SELECT DISTINCT centroid_id FROM deployed_anomaly_model) LEFT JOIN $scored_history USING (centroid_id)
GROUP BY centroid_id
