WITH transactions AS $merged_transactions
SELECT * EXCLUDE (origin, second) FROM $window_features
