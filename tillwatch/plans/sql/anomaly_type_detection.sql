WITH cases AS (
    SELECT audits.anomaly_type, bool_or(fraud_prob >= 0.5) AS supervised, bool_or(anomaly_score > 3) AS unsupervised
    FROM labeled_transactions audits LEFT JOIN $scored_history USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id, audits.anomaly_type
)
SELECT anomaly_type,
    count(*) AS cases,
    count(*) FILTER (supervised AND unsupervised) AS both_models,
    count(*) FILTER (supervised AND NOT unsupervised) AS supervised_only,
    count(*) FILTER (NOT supervised AND unsupervised) AS unsupervised_only,
    count(*) FILTER (NOT supervised AND NOT unsupervised) AS missed,
    count(*) FILTER (supervised IS NULL) AS not_found,
    (both_models + supervised_only + unsupervised_only) / nullif(count(*) - not_found, 0) AS detection_rate
FROM cases
GROUP BY anomaly_type
