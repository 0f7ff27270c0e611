WITH scored AS $scored_history FROM $product_summary
