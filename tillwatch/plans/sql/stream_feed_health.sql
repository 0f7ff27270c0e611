WITH messages AS (SELECT *, floor(epoch(received_at) / 3600)::BIGINT AS hour_no FROM transaction_feed),
store_hours AS (
    SELECT store_location, unnest(generate_series(min(hour_no), (SELECT max(hour_no) FROM messages))) AS hour_no
    FROM messages
    GROUP BY store_location
)
SELECT to_timestamp(h.hour_no * 3600) AS hour, h.store_location,
    count(feed_id) AS messages,
    count(feed_id) - count(transaction_id) AS without_id,
    count(feed_id) - count(timestamp) AS undated,
    max(epoch_us(received_at) - epoch_us(timestamp)) / 3.6e9 AS max_lag_hours,
    avg(count(feed_id)) OVER (
        PARTITION BY h.store_location, (h.hour_no % 24 + 24) % 24 ORDER BY h.hour_no
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_messages,
    coalesce(usual_messages - count(feed_id) > 3 * sqrt(usual_messages), false) AS is_failing
FROM store_hours h
LEFT JOIN messages m ON h.hour_no = m.hour_no AND h.store_location IS NOT DISTINCT FROM m.store_location
GROUP BY h.hour_no, h.store_location
