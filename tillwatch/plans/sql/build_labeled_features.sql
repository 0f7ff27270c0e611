WITH findings AS (
    SELECT transaction_id, anomaly_type AS finding, sum(count(*)) OVER (PARTITION BY transaction_id) AS audits
    FROM labeled_transactions
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY finding IS NULL, count(*) DESC, finding) = 1
)
SELECT product_id, transaction_id, product_name, product_category, store_location, transaction_amount,
    return_reason, timestamp, txn_30d, returns_30d, avg_price_30d, fraud_flag,
    finding AS anomaly_type, coalesce(audits, 0)::BIGINT AS audits
FROM $history_features LEFT JOIN findings USING (transaction_id)
