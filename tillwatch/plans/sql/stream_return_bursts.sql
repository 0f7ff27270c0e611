WITH gaps AS (
    SELECT *,
        epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY product_id, store_location ORDER BY timestamp)
            > 24 * 3.6e9 AS after_gap
    FROM $first_messages
    WHERE return_reason <> 'No Return' AND product_id IS NOT NULL AND store_location IS NOT NULL AND date IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY product_id, store_location ORDER BY timestamp) AS burst
    FROM gaps
)
SELECT product_id, store_location, min(timestamp) AS first_at, max(timestamp) AS last_at,
    count(*) AS returns, sum(transaction_amount) AS total_amount
FROM runs
GROUP BY product_id, store_location, burst
HAVING count(*) >= 5
