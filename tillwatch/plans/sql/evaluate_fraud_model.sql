WITH labeled AS (
    SELECT fraud_flag AS actual, predicted_fraud_flag AS predicted,
        least(greatest(fraud_prob, 1e-15), 1 - 1e-15) AS clamped,
        rank() OVER (ORDER BY fraud_prob) + (count(*) OVER (PARTITION BY fraud_prob) - 1) / 2 AS mid_rank
    FROM $scored_history
    WHERE fraud_flag IN (0, 1)
)
SELECT count(*) AS labeled_rows,
    sum(actual * predicted) / nullif(sum(predicted), 0) AS precision,
    sum(actual * predicted) / nullif(sum(actual), 0) AS recall,
    avg((actual = predicted)::INT) AS accuracy,
    2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0) AS f1_score,
    avg(-ln(if(actual = 1, clamped, 1 - clamped))) AS log_loss,
    (sum(actual * mid_rank) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
FROM labeled
