WITH limited AS (
    SELECT cutoff, fraud_flag, fraud_prob,
        if(cutoff = 'contamination', normalized_distance, anomaly_score) AS value,
        coalesce(fixed, if(cutoff = 'contamination', contamination_threshold, sigma_threshold)) AS threshold
    FROM (VALUES ('fixed_3', 3), ('fixed_4', 4), ('three_sigma', NULL), ('contamination', NULL)) cutoffs(cutoff, fixed)
    LEFT JOIN $normalized_history ON true
)
SELECT cutoff, threshold,
    count(*) FILTER (value > threshold) AS flagged,
    count(*) FILTER (value > threshold AND fraud_flag = 1) AS frauds,
    count(*) FILTER (value > threshold AND fraud_flag = 1 AND fraud_prob < 0.5) AS added_frauds
FROM limited
GROUP BY 1, 2
