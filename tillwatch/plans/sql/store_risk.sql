WITH scored AS $scored_history FROM $store_summary
