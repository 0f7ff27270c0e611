SELECT transaction_id, fraud_prob, anomaly_score,
    strongest.term AS fraud_term,
    -strongest.rank AS fraud_contribution,
    widest.term AS anomaly_term,
    -widest.rank / nullif(anomaly_score ^ 2, 0) AS anomaly_share
FROM $scored_history
WHERE is_alert
