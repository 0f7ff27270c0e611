WITH months AS MATERIALIZED (
    SELECT date_trunc('month', date)::DATE AS month, product_category,
        count(*) AS transactions,
        avg(fraud_prob) AS avg_fraud_prob,
        median(anomaly_score) AS median_anomaly_score,
        avg(fraud_flag) FILTER (fraud_flag IN (0, 1)) AS fraud_rate
    FROM $scored_history
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*, previous.avg_fraud_prob AS previous_avg_fraud_prob
FROM months this LEFT JOIN months previous
    ON previous.month = this.month - INTERVAL 1 MONTH
    AND previous.product_category IS NOT DISTINCT FROM this.product_category
