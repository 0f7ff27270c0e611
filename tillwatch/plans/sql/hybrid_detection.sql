WITH scored AS MATERIALIZED $scored_history
SELECT f.product_id, f.transaction_id, f.product_name, f.product_category, f.store_location, f.transaction_amount,
    f.return_reason, f.timestamp, f.txn_30d, f.returns_30d, f.avg_price_30d, f.fraud_flag, f.anomaly_type,
    p.predicted_fraud_flag, p.predicted_fraud_flag_probs, a.anomaly_score,
    if(p.fraud_prob >= 0.5, 'Likely Fraud (Supervised)', if(a.anomaly_score > 3, 'Anomalous (Unsupervised)', 'Normal'))
        AS hybrid_risk_label,
    ['LOW', 'MEDIUM', 'HIGH'][1 + if(p.fraud_prob >= 0.5, 1, 0) + if(a.anomaly_score > 4, 1, 0)] AS risk_bucket
FROM scored f LEFT JOIN scored p USING (transaction_id) LEFT JOIN scored a USING (transaction_id)
