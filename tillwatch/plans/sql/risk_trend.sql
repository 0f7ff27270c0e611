SELECT date, risk_bucket,
    count(*) AS transactions,
    transactions / sum(transactions) OVER (PARTITION BY date) AS share_of_day,
    (sum(transactions) OVER (PARTITION BY risk_bucket ORDER BY date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT
        AS transactions_7d
FROM $scored_history
WHERE date IS NOT NULL
GROUP BY date, risk_bucket
