SELECT product_id, date,
    count(*) FILTER (in_time AND return_reason = 'Damaged') AS damaged_returns,
    avg(transaction_amount) FILTER (in_time) AS avg_price,
    count(*) FILTER (in_time) AS total_txns,
    count(*) FILTER (NOT in_time) AS late_txns
FROM (
    SELECT *, epoch_us(received_at) < epoch_us(date + INTERVAL 1 DAY + INTERVAL 48 HOUR) AS in_time
    FROM $first_messages
)
WHERE date IS NOT NULL
GROUP BY product_id, date
