WITH verdicts AS (
    SELECT prob_percent::INT AS prob_percent, score_limit::INT AS score_limit, fraud_flag,
        fraud_prob >= prob_percent / 100 OR anomaly_score > score_limit AS raised
    FROM (FROM range(10, 100, 10) p(prob_percent), range(2, 7) s(score_limit)) LEFT JOIN $scored_history ON true
)
SELECT prob_percent, score_limit,
    count(*) FILTER (raised) AS alerts,
    count(*) FILTER (raised AND fraud_flag = 1) AS true_alerts,
    count(*) FILTER (raised AND fraud_flag = 0) AS false_alerts,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(count(*) FILTER (fraud_flag = 1), 0) AS alert_recall
FROM verdicts
GROUP BY 1, 2
