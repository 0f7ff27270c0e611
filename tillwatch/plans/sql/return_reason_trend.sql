SELECT date_trunc('month', make_timestamp(epoch_us(timestamp)))::DATE AS month, product_category, return_reason,
    count(*) AS returns,
    count(*) FILTER (fraud_flag = 1) AS frauds,
    count(*) / sum(count(*)) OVER category AS return_rate,
    count(*) / sum(count(*)) FILTER (return_reason <> 'No Return') OVER category AS share_of_returns
FROM retail_transactions
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
WINDOW category AS (PARTITION BY month, product_category)
QUALIFY return_reason <> 'No Return'
