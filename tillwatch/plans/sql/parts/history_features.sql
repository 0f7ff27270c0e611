-- The history with its features.
WITH transactions AS (FROM retail_transactions)
SELECT *, NULL::VARCHAR AS anomaly_type, make_timestamp(epoch_us(timestamp))::DATE AS date FROM $window_features
