SELECT product_id, date, damaged_returns, avg_price, damaged_limit, usual_price
FROM $judged_days
WHERE damaged_returns > damaged_limit AND avg_price < usual_price
