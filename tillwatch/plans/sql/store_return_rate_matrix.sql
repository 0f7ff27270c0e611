SELECT store_location,
    avg(returned) FILTER (product_category = 'Electronics') AS electronics,
    avg(returned) FILTER (product_category = 'Apparel') AS apparel,
    avg(returned) FILTER (product_category = 'Home') AS home,
    avg(returned) FILTER (product_category = 'Toys') AS toys,
    avg(returned) FILTER (product_category = 'Sports') AS sports,
    avg(returned) FILTER (product_category = 'Beauty') AS beauty,
    avg(returned) FILTER (product_category = 'Tools') AS tools,
    avg(returned) FILTER (product_category = 'Grocery') AS grocery,
    avg(returned) FILTER (
        product_category IS NULL
        OR product_category NOT IN ('Electronics', 'Apparel', 'Home', 'Toys', 'Sports', 'Beauty', 'Tools', 'Grocery')
    ) AS other_categories,
    avg(returned) AS all_categories
FROM (SELECT *, if(return_reason <> 'No Return', 1, 0) AS returned FROM retail_transactions)
WHERE store_location IS NOT NULL
GROUP BY store_location
