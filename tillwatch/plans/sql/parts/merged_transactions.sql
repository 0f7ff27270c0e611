-- The history after the last message of each id has replaced that id's rows.
SELECT *, 'kept' AS origin FROM retail_transactions ANTI JOIN transaction_feed USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, received_at),
    if(transaction_id IN (SELECT transaction_id FROM retail_transactions), 'updated', 'inserted') AS origin
FROM transaction_feed
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, feed_id DESC) = 1
