WITH ranged AS MATERIALIZED (
    SELECT fraud_flag, fraud_prob,
        min(fraud_prob) OVER () AS low,
        (max(fraud_prob) OVER () - low) / 40 AS width,
        if(width = 0, 0, least(floor((fraud_prob - low) / width), 39))::INT AS bin
    FROM $scored_history
    WHERE fraud_flag IS NOT NULL
),
bins AS (
    SELECT *, unnest(range(40))::INT AS bin
    FROM (SELECT fraud_flag, low, width, count(*) AS size FROM ranged GROUP BY ALL)
)
SELECT fraud_flag, bin,
    bins.low + bin * bins.width AS bin_start,
    bin_start + bins.width AS bin_end,
    count(fraud_prob) AS transactions,
    transactions / nullif(size * bins.width, 0) AS density
FROM bins LEFT JOIN ranged USING (fraud_flag, bin)
GROUP BY fraud_flag, bin, bins.low, bins.width, size
