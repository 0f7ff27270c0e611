WITH messages AS $first_messages, scored AS $scored_messages FROM $product_summary
