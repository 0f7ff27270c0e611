WITH days AS $judged_days,
peaks AS (
    SELECT product_id, date AS peak_date, damaged_returns, avg_price
    FROM days
    WHERE damaged_returns > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY damaged_returns DESC, date) = 1
),
priced AS (
    SELECT peaks.*, sum(total_amount)::DOUBLE / sum(amounts) AS prior_avg_price
    FROM peaks LEFT JOIN days ON days.product_id = peaks.product_id AND peak_date - date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY damaged_returns DESC, product_id)::INT AS spike_rank, *,
    avg_price / nullif(prior_avg_price, 0) AS price_ratio
FROM priced
QUALIFY spike_rank <= 100
