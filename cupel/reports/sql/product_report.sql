SELECT
    product_key, product_number, category,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
    coalesce(sum(sales_amount - quantity::BIGINT * cost), 0)::BIGINT AS total_margin,
    total_sales / nullif(total_quantity, 0) AS average_unit_price,
    max(order_date) AS last_order_date
FROM dim_products
LEFT JOIN dated_facts USING (product_key)
GROUP BY product_key, product_number, category
