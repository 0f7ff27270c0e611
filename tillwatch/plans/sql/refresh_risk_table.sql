WITH transactions AS $merged_transactions,
features AS $window_features,
changes AS (
    SELECT product_id, timestamp FROM transactions WHERE origin <> 'kept'
    UNION
    SELECT product_id, timestamp FROM retail_transactions SEMI JOIN transaction_feed USING (transaction_id)
)
SELECT transaction_id, product_id, store_location, timestamp, origin <> 'kept' AS from_feed,
    txn_30d, returns_30d, avg_price_30d, fraud_prob, anomaly_score, risk_bucket
FROM $model_scores r SEMI JOIN changes c
    ON r.product_id IS NOT DISTINCT FROM c.product_id
    AND (r.second - floor(epoch(c.timestamp)) BETWEEN 0 AND 30 * 86400 OR coalesce(r.timestamp, c.timestamp) IS NULL)
