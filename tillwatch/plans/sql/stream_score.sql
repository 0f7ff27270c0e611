WITH messages AS (FROM transaction_feed)
SELECT feed_id, transaction_id, txn_30d, returns_30d, avg_price_30d,
    fraud_prob, anomaly_score, hybrid_risk_label, risk_bucket
FROM $scored_messages
