-- Each of the `messages`, scored as if it were the only row added to the history.
WITH seen AS (
    SELECT m.feed_id, h.transaction_amount, h.return_reason,
        h.store_location IS NOT DISTINCT FROM m.store_location AS same_store
    FROM messages m JOIN retail_transactions h ON h.product_id IS NOT DISTINCT FROM m.product_id
    WHERE floor(epoch(m.timestamp)) - floor(epoch(h.timestamp)) BETWEEN 0 AND 30 * 86400
        OR (m.timestamp IS NULL AND h.timestamp IS NULL)
    UNION ALL
    SELECT feed_id, transaction_amount, return_reason, true FROM messages
),
windows AS (
    SELECT feed_id,
        count(*) FILTER (same_store) AS txn_30d,
        count(*) FILTER (same_store AND return_reason <> 'No Return') AS returns_30d,
        avg(transaction_amount) AS avg_price_30d
    FROM seen GROUP BY feed_id
),
features AS (FROM messages JOIN windows USING (feed_id))
FROM $model_scores
