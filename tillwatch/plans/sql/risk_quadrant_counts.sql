WITH scored AS MATERIALIZED $normalized_history
SELECT high_fraud_prob, high_anomaly_score,
    count(row_id) AS transactions,
    count(row_id) FILTER (fraud_flag = 1) AS frauds,
    count(row_id) FILTER (fraud_flag IS NULL OR fraud_flag NOT IN (0, 1)) AS unlabeled,
    (SELECT max(sigma_threshold) FROM scored) AS threshold
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) quadrants(high_fraud_prob, high_anomaly_score)
LEFT JOIN scored
    ON high_fraud_prob = (fraud_prob >= 0.5) AND high_anomaly_score = coalesce(anomaly_score > sigma_threshold, false)
GROUP BY 1, 2
