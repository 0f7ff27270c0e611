WITH file_columns AS (
    SELECT file_name, unnest(range(1, 10))::INT AS position,
        unnest([
            'transaction_id', 'product_id', 'product_name', 'product_category', 'store_location',
            'transaction_amount', 'return_reason', 'timestamp', 'fraud_flag'
        ]) AS column_name
    FROM (SELECT DISTINCT file_name FROM transaction_csv_lines)
)
SELECT file_name, position::INT AS position, column_name,
    count(text) AS filled_values,
    CASE count(text)
        WHEN 0 THEN 'STRING'
        WHEN count(whole) THEN 'BIGINT'
        WHEN count(number) THEN 'DOUBLE'
        WHEN count(instant) THEN 'TIMESTAMP'
        ELSE 'STRING'
    END AS detected_type
FROM file_columns LEFT JOIN $csv_values USING (file_name, position)
GROUP BY 1, 2, 3
