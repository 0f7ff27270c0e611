-- The well-formed lines after the header as transactions, and whether all their values are valid.
SELECT file_name, line_no,
    max(text) FILTER (position = 1) AS transaction_id,
    max(whole) FILTER (position = 2) AS product_id,
    max(text) FILTER (position = 3) AS product_name,
    max(text) FILTER (position = 4) AS product_category,
    max(text) FILTER (position = 5) AS store_location,
    max(number) FILTER (position = 6) AS transaction_amount,
    max(text) FILTER (position = 7) AS return_reason,
    max(instant) FILTER (position = 8) AS timestamp,
    max(try_cast(whole AS INT)) FILTER (position = 9) AS fraud_flag,
    bool_and(text IS NULL OR CASE position
        WHEN 2 THEN whole IS NOT NULL
        WHEN 6 THEN number IS NOT NULL
        WHEN 8 THEN instant IS NOT NULL
        WHEN 9 THEN try_cast(whole AS INT) IS NOT NULL
        ELSE true
    END) AS is_good
FROM $csv_values
GROUP BY file_name, line_no
