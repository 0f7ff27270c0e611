-- The history with its features and scores.
WITH features AS $history_features FROM $model_scores
