-- The scored history, with each score in radii of its cluster, and both cut-offs that depend on the whole table.
SELECT *,
    quantile_cont(normalized_distance, 0.977) OVER () AS contamination_threshold,
    avg(anomaly_score) OVER () + 3 * stddev_samp(anomaly_score) OVER () AS sigma_threshold
FROM (
    SELECT *,
        coalesce(anomaly_score / nullif(sqrt(avg(anomaly_score ^ 2) OVER (PARTITION BY centroid_id)), 0), 0)
            AS normalized_distance
    FROM $scored_history
)
