SELECT transaction_id, transaction_amount, product_id, product_name, store_location, return_reason,
    centroid_id, nearest_centroids_distance
FROM $scored_history
