SELECT
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    avg(price) AS average_price,
    count(DISTINCT order_number) AS order_count,
    (SELECT count(DISTINCT customer_id) FROM dim_customers) AS customer_count,
    count(DISTINCT customer_id) AS buying_customers,
    (SELECT count(DISTINCT product_number) FROM dim_products) AS product_count,
    count(DISTINCT product_number) AS sold_products,
    (SELECT min(order_date) FROM dated_facts) AS first_order_date,
    (SELECT max(order_date) FROM dated_facts) AS last_order_date
FROM joined_star
