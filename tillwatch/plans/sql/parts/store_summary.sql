-- The rows of `scored` per store and category.
SELECT store_location, product_category,
    count(*) AS transactions,
    count(*) FILTER (return_reason <> 'No Return') AS returns,
    returns / transactions AS return_rate,
    avg(fraud_prob) AS avg_fraud_prob,
    avg(anomaly_score) AS avg_anomaly_score,
    count(*) FILTER (fraud_prob >= 0.5 OR anomaly_score > 3) AS flagged_txns
FROM scored
GROUP BY 1, 2
