SELECT
    CASE
        WHEN grouping(store_location) = 0 AND grouping(month) = 0 THEN 'store_month'
        WHEN grouping(store_location) = 0 THEN 'store'
        WHEN grouping(month) = 0 THEN 'month'
        ELSE 'total'
    END AS level,
    store_location, month,
    count(*) AS refunds,
    sum(transaction_amount) AS refunded_amount,
    sum(transaction_amount * fraud_prob) AS expected_loss,
    coalesce(sum(transaction_amount) FILTER (fraud_flag = 1 AND alerted), 0) AS caught_loss,
    coalesce(sum(transaction_amount) FILTER (fraud_flag = 1 AND NOT alerted), 0) AS missed_loss
FROM (
    SELECT *, date_trunc('month', date)::DATE AS month, fraud_prob >= 0.5 OR anomaly_score > 4 AS alerted
    FROM $scored_history
    WHERE transaction_amount > 0 AND return_reason <> 'No Return'
)
GROUP BY CUBE (store_location, month)
HAVING count(*) > 0
