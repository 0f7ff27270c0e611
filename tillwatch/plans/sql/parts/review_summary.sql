-- Each reviewed id with its last review, its number of reviews and the time of its first one.
SELECT *,
    count(*) OVER (PARTITION BY transaction_id) AS reviews,
    min(reviewed_at) OVER (PARTITION BY transaction_id) AS first_reviewed_at
FROM (SELECT DISTINCT * FROM alert_reviews)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
