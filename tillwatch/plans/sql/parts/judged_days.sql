-- The days of known products, each beside what is usual for its product.
SELECT *,
    avg(damaged_returns) OVER product + 3 * stddev_samp(damaged_returns) OVER product AS damaged_limit,
    avg(avg_price) OVER product AS usual_price
FROM $product_days
WHERE product_id IS NOT NULL AND date IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
