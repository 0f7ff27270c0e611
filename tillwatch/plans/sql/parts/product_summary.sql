-- The rows of `scored` per product, ranked.
SELECT product_id,
    count(*) AS transactions,
    avg(fraud_prob) AS avg_fraud_prob,
    max(anomaly_score) AS max_anomaly_score,
    count(*) FILTER (fraud_prob >= 0.5 OR anomaly_score > 3) AS flagged_txns,
    flagged_txns / transactions AS flagged_share,
    rank() OVER (ORDER BY flagged_share DESC) AS risk_rank
FROM scored
WHERE product_id IS NOT NULL
GROUP BY product_id
