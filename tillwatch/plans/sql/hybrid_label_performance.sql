SELECT hybrid_risk_label, risk_bucket,
    count(*) AS transactions,
    count(*) FILTER (fraud_flag IN (0, 1)) AS labeled,
    count(*) FILTER (fraud_flag = 1) AS frauds,
    frauds / nullif(labeled, 0) AS fraud_rate,
    frauds / nullif(sum(frauds) OVER (), 0) AS share_of_frauds
FROM $scored_history
GROUP BY 1, 2
