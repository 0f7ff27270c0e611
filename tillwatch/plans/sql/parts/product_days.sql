-- The history per product and UTC day.
SELECT product_id,
    make_timestamp(epoch_us(timestamp))::DATE AS date,
    count(*) FILTER (return_reason = 'Damaged') AS damaged_returns,
    sum(transaction_amount::DECIMAL(38, 2)) AS total_amount,
    count(transaction_amount) AS amounts,
    total_amount::DOUBLE / amounts AS avg_price,
    count(*) AS total_txns
FROM retail_transactions
GROUP BY 1, 2
