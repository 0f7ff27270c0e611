-- The first message of each transaction id.
SELECT *, make_timestamp(epoch_us(timestamp))::DATE AS date
FROM transaction_feed
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, feed_id) = 1
