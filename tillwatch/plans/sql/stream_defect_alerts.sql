WITH counted AS (
    SELECT product_id, date, feed_id, received_at,
        coalesce(damaged_limit, 0) AS damaged_limit,
        count(*) OVER (PARTITION BY product_id, date) AS damaged_returns,
        count(*) OVER (PARTITION BY product_id, date ORDER BY received_at, feed_id) AS so_far
    FROM $first_messages LEFT JOIN (SELECT DISTINCT product_id, damaged_limit FROM $judged_days) USING (product_id)
    WHERE return_reason = 'Damaged' AND product_id IS NOT NULL AND date IS NOT NULL
)
SELECT * EXCLUDE so_far
FROM counted
WHERE so_far >= 3 AND so_far > damaged_limit
QUALIFY so_far = min(so_far) OVER (PARTITION BY product_id, date)
