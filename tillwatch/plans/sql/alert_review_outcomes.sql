SELECT date_trunc('month', date)::DATE AS month, risk_bucket,
    count(*) AS alerts,
    count(reviews) AS reviewed,
    count(*) FILTER (verdict = 'fraud') AS confirmed,
    count(*) FILTER (verdict = 'not_fraud') AS dismissed,
    confirmed / nullif(confirmed + dismissed, 0) AS confirm_rate,
    median((epoch_us(first_reviewed_at) - epoch_us(timestamp)) / 3.6e9) AS median_hours
FROM $scored_history LEFT JOIN $review_summary USING (transaction_id)
WHERE is_alert
GROUP BY 1, 2
