SELECT least(floor(fraud_prob * 10), 9)::INT AS band, band / 10 AS band_start, (band + 1) / 10 AS band_end,
    count(*) AS labeled,
    count(*) FILTER (fraud_flag = 1) AS frauds,
    avg(fraud_prob) AS avg_fraud_prob,
    avg(fraud_flag) AS fraud_rate,
    sum(fraud_flag - fraud_prob) / nullif(sqrt(sum(fraud_prob * (1 - fraud_prob))), 0) AS excess_sigmas
FROM $scored_history
WHERE fraud_flag IN (0, 1)
GROUP BY band
