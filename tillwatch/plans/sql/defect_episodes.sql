WITH spikes AS (
    SELECT product_id, date, date - lag(date) OVER (PARTITION BY product_id ORDER BY date) AS days_since_last
    FROM $judged_days
    WHERE damaged_returns > damaged_limit
),
runs AS (
    SELECT *, count(*) FILTER (days_since_last > 1) OVER (PARTITION BY product_id ORDER BY date) AS episode FROM spikes
)
SELECT runs.product_id, min(date) AS first_date, max(date) AS last_date,
    count(*) AS total_txns,
    count(*) FILTER (return_reason = 'Damaged') AS damaged_returns,
    count(DISTINCT store_location) FILTER (return_reason = 'Damaged') AS stores,
    avg(transaction_amount) AS avg_price
FROM runs JOIN retail_transactions t
    ON t.product_id = runs.product_id AND make_timestamp(epoch_us(t.timestamp))::DATE = runs.date
GROUP BY runs.product_id, episode
