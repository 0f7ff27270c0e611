-- The rows of `features` with the scores of both deployed models and all that follows from them.
WITH numbered AS MATERIALIZED (
    SELECT *, (return_reason IS DISTINCT FROM 'No Return')::INT AS is_return, row_number() OVER () AS row_id
    FROM features
),
parameters AS (FROM deployed_fraud_model UNION ALL BY NAME FROM deployed_anomaly_model),
term_values AS MATERIALIZED (
    SELECT row_id, term, weight, centroid_id, coordinate,
        CASE
            WHEN term = 'intercept' THEN 1
            WHEN contains(term, '=') THEN coalesce(term IN (
                'product_category=' || product_category,
                'store_location=' || store_location,
                'return_reason=' || return_reason
            ), false)::INT
            ELSE coalesce((
                CASE term
                    WHEN 'transaction_amount' THEN transaction_amount
                    WHEN 'product_id' THEN product_id
                    WHEN 'is_return' THEN is_return
                    WHEN 'txn_30d' THEN txn_30d
                    WHEN 'returns_30d' THEN returns_30d
                    WHEN 'avg_price_30d' THEN avg_price_30d
                END - center) / nullif(spread, 0), 0)
        END AS value
    FROM numbered, parameters
),
logits AS (
    SELECT row_id,
        1 / (1 + exp(-list_sum(list_sort(list(weight * value))))) AS fraud_prob,
        min({'rank': -weight * value, 'term': term}) FILTER (weight * value > 0 AND term <> 'intercept') AS strongest
    FROM term_values WHERE weight IS NOT NULL GROUP BY row_id
),
distances AS (
    SELECT row_id, centroid_id,
        sqrt(list_sum(list_sort(list((value - coordinate) ^ 2)))) AS distance,
        min({'rank': -((value - coordinate) ^ 2), 'term': term}) AS widest
    FROM term_values WHERE centroid_id IS NOT NULL GROUP BY row_id, centroid_id
),
clusters AS (
    SELECT row_id,
        min(distance) AS anomaly_score,
        first(centroid_id ORDER BY distance, centroid_id) AS centroid_id,
        first(widest ORDER BY distance, centroid_id) AS widest,
        list({'centroid_id': centroid_id, 'distance': distance} ORDER BY distance, centroid_id)
            AS nearest_centroids_distance
    FROM distances GROUP BY row_id
)
SELECT *,
    (fraud_prob >= 0.5)::INT AS predicted_fraud_flag,
    [{'label': 0, 'prob': 1 - fraud_prob}, {'label': 1, 'prob': fraud_prob}] AS predicted_fraud_flag_probs,
    if(fraud_prob >= 0.5, 'Likely Fraud (Supervised)', if(anomaly_score > 3, 'Anomalous (Unsupervised)', 'Normal'))
        AS hybrid_risk_label,
    fraud_prob >= 0.5 OR anomaly_score > 4 AS is_alert,
    if(fraud_prob >= 0.5 AND anomaly_score > 4, 'HIGH', if(is_alert, 'MEDIUM', 'LOW')) AS risk_bucket
FROM numbered JOIN logits USING (row_id) JOIN clusters USING (row_id)
