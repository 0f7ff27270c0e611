WITH compared AS (
    SELECT *,
        row_number() OVER (PARTITION BY t) AS copy_no,
        count(*) OVER (PARTITION BY t) AS copies,
        count(transaction_id) OVER (PARTITION BY transaction_id) AS rows_of_id
    FROM retail_transactions t
),
checks AS (
    SELECT
        transaction_id IS NULL AS null_transaction_id,
        product_id IS NULL AS null_product_id,
        product_name IS NULL AS null_product_name,
        product_category IS NULL AS null_product_category,
        store_location IS NULL AS null_store_location,
        transaction_amount IS NULL AS null_transaction_amount,
        return_reason IS NULL AS null_return_reason,
        timestamp IS NULL AS null_timestamp,
        fraud_flag IS NULL AS null_fraud_flag,
        copy_no > 1 AS repeated_row,
        rows_of_id > 1 AS shared_id,
        rows_of_id > copies AS conflicting_id,
        transaction_amount <= 0 AS amount_not_positive,
        fraud_flag NOT IN (0, 1) AS flag_not_binary,
        'store_location=' || store_location NOT IN (SELECT term FROM deployed_fraud_model) AS unknown_store_location,
        'product_category=' || product_category NOT IN (SELECT term FROM deployed_fraud_model)
            AS unknown_product_category,
        'return_reason=' || return_reason NOT IN (SELECT term FROM deployed_fraud_model) AS unknown_return_reason
    FROM compared
),
counts AS (SELECT count(nullif(COLUMNS(*), false)) FROM checks)
SELECT check_name, failed_rows, (SELECT count(*) FROM retail_transactions) AS total_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
