WITH days AS $product_days
SELECT product_id, date, damaged_returns, avg_price, total_txns
FROM days
WHERE product_id = (SELECT product_id FROM days WHERE product_id IS NOT NULL ORDER BY damaged_returns DESC, 1 LIMIT 1)
