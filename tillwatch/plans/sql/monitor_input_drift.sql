WITH transactions AS $merged_transactions,
featured AS (SELECT *, origin = 'inserted' AS is_new FROM $window_features),
numbers AS (
    SELECT is_new,
        unnest(['product_id', 'transaction_amount', 'txn_30d', 'returns_30d', 'avg_price_30d']) AS input_name,
        unnest([
            product_id::DECIMAL(38, 6), round(transaction_amount, 6)::DECIMAL(38, 6), txn_30d, returns_30d,
            round(avg_price_30d, 6)::DECIMAL(38, 6)
        ]) AS value
    FROM featured
),
deciles AS (
    SELECT input_name, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (
        SELECT input_name, list(value ORDER BY value) AS sorted
        FROM numbers
        WHERE NOT is_new AND value IS NOT NULL
        GROUP BY input_name
    )
),
binned AS (
    SELECT is_new, input_name,
        if(value IS NULL, NULL, coalesce(len(list_filter(edges, lambda edge: edge < value)), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN deciles USING (input_name)
    UNION ALL
    SELECT is_new, unnest(['product_category', 'store_location', 'return_reason', 'is_return']),
        unnest([product_category, store_location, return_reason, (return_reason IS DISTINCT FROM 'No Return')::VARCHAR])
    FROM featured
),
shares AS (
    SELECT input_name, bin, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
        (old_count + 0.5) / sum(old_count + 0.5) OVER (PARTITION BY input_name) AS old_share,
        (new_count + 0.5) / sum(new_count + 0.5) OVER (PARTITION BY input_name) AS new_share
    FROM binned
    GROUP BY input_name, bin
)
SELECT input_name,
    coalesce(sum(old_count), 0)::BIGINT AS old_rows,
    coalesce(sum(new_count), 0)::BIGINT AS new_rows,
    coalesce(sum(old_count) FILTER (bin IS NULL), 0)::BIGINT AS old_nulls,
    coalesce(sum(new_count) FILTER (bin IS NULL), 0)::BIGINT AS new_nulls,
    count(old_count) AS bins,
    if(old_rows > 0 AND new_rows > 0, sum((new_share - old_share) * ln(new_share / old_share)), NULL) AS stability_index
FROM unnest([
    'product_category', 'store_location', 'return_reason', 'is_return',
    'product_id', 'transaction_amount', 'txn_30d', 'returns_30d', 'avg_price_30d'
]) AS inputs(input_name)
LEFT JOIN shares USING (input_name)
GROUP BY input_name
