SELECT product_id, date, damaged_returns, avg_price, total_txns FROM $product_days
