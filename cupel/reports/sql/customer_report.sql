SELECT
    customer_key, customer_id, country,
    ((20250101 - strftime(birthdate, '%Y%m%d')::INT) // 10000)::INT AS age,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT product_key) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    (DATE '2025-01-01' - last_order_date)::INT AS recency_days,
    total_sales / nullif(order_count, 0) AS average_order_value
FROM dim_customers
LEFT JOIN dated_facts USING (customer_key)
GROUP BY customer_key, customer_id, country, birthdate
