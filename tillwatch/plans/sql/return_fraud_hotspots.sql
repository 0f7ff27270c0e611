WITH counts AS (
    SELECT store_location, product_id,
        count(*) AS returns,
        count(*) FILTER (is_alert) AS suspicious_returns,
        max(fraud_prob) FILTER (is_alert) AS max_fraud_prob,
        min(timestamp) FILTER (is_alert) AS first_seen,
        max(timestamp) FILTER (is_alert) AS last_seen
    FROM $scored_history
    WHERE return_reason <> 'No Return' AND product_id IS NOT NULL AND store_location IS NOT NULL
    GROUP BY 1, 2
)
SELECT store_location,
    row_number() OVER (PARTITION BY store_location ORDER BY suspicious_returns DESC, product_id)::INT AS store_rank,
    * EXCLUDE store_location
FROM counts
WHERE suspicious_returns > 0
QUALIFY store_rank <= 10
