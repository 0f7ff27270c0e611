WITH alerts AS (
    SELECT transaction_id, count(*) AS alert_rows, max(fraud_prob) AS max_fraud_prob
    FROM $scored_history
    WHERE is_alert AND transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT alerts.*, if(reviews > 0, 'reviewed', 'open') AS status, coalesce(reviews, 0) AS reviews,
    reviewed_at, reviewer, verdict
FROM alerts LEFT JOIN $review_summary USING (transaction_id)
