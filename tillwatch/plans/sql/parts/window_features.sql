-- The rows of `transactions` with their 30-day features.
SELECT *,
    count(*) OVER in_store AS txn_30d,
    count(*) FILTER (return_reason <> 'No Return') OVER in_store AS returns_30d,
    (sum(transaction_amount::DECIMAL(38, 2)) OVER everywhere)::DOUBLE
        / nullif(count(transaction_amount) OVER everywhere, 0) AS avg_price_30d
FROM (SELECT *, floor(epoch(timestamp))::BIGINT AS second FROM transactions)
WINDOW
    in_store AS (PARTITION BY product_id, store_location ORDER BY second RANGE 30 * 86400 PRECEDING),
    everywhere AS (PARTITION BY product_id ORDER BY second RANGE 30 * 86400 PRECEDING)
