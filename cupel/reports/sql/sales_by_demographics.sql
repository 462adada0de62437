SELECT
    grouping(country, gender, marital_status)::INT AS rolled_up,
    country, gender, marital_status,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_number) AS order_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM joined_star
GROUP BY CUBE (country, gender, marital_status)
HAVING line_count > 0
