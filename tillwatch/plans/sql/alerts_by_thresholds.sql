WITH limited AS (
    SELECT r.transaction_id, r.timestamp, r.store_location, fraud_prob, anomaly_score, setting_id,
        coalesce(s.fraud_prob_limit, 0.5) AS fraud_prob_limit,
        coalesce(s.anomaly_score_limit, 4) AS anomaly_score_limit
    FROM $scored_history r LEFT JOIN alert_thresholds s
        ON s.valid_from <= r.timestamp AND (s.store_location = r.store_location OR s.store_location IS NULL)
    WINDOW by_precedence AS (PARTITION BY row_id ORDER BY s.store_location IS NULL, valid_from DESC, setting_id DESC)
    QUALIFY row_number() OVER by_precedence = 1
)
FROM limited WHERE fraud_prob >= fraud_prob_limit OR anomaly_score > anomaly_score_limit
