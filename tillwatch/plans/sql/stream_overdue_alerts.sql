WITH messages AS $first_messages
SELECT m.transaction_id, received_at, risk_bucket, min(reviewed_at) AS answered_at, answered_at IS NULL AS overdue
FROM $scored_messages m LEFT JOIN alert_reviews r
    ON r.transaction_id = m.transaction_id AND epoch_us(reviewed_at) - epoch_us(received_at) BETWEEN 0 AND 72 * 3.6e9
WHERE is_alert
GROUP BY 1, 2, 3
