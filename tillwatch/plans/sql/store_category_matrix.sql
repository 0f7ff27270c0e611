WITH cells AS MATERIALIZED (
    SELECT store_location, product_category, avg(fraud_prob) AS avg_fraud_prob
    FROM $scored_history
    WHERE store_location IS NOT NULL AND product_category IS NOT NULL
    GROUP BY 1, 2
),
grid AS (FROM (SELECT DISTINCT store_location FROM cells), (SELECT DISTINCT product_category FROM cells))
SELECT store_location, product_category,
    dense_rank() OVER (ORDER BY store_location)::INT AS row_no,
    dense_rank() OVER (ORDER BY product_category)::INT AS column_no,
    avg_fraud_prob
FROM grid LEFT JOIN cells USING (store_location, product_category)
