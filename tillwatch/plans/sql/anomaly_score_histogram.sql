WITH ranged AS MATERIALIZED (
    SELECT anomaly_score, sigma_threshold,
        min(anomaly_score) OVER () AS low,
        (max(anomaly_score) OVER () - low) / 50 AS width,
        if(width = 0, 0, least(floor((anomaly_score - low) / width), 49))::INT AS bin
    FROM $normalized_history
),
bins AS (
    SELECT unnest(range(50))::INT AS bin, * FROM (SELECT DISTINCT low, width, sigma_threshold AS threshold FROM ranged)
)
SELECT bin, bins.low + bin * bins.width AS bin_start, bin_start + bins.width AS bin_end,
    count(anomaly_score) AS transactions, threshold
FROM bins LEFT JOIN ranged USING (bin)
GROUP BY bin, bins.low, bins.width, threshold
