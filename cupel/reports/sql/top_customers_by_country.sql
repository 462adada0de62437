SELECT
    country, order_year,
    (row_number() OVER (market ORDER BY total_sales DESC, customer_id))::INT AS sales_rank,
    customer_id, total_sales,
    total_sales / nullif(sum(total_sales) OVER market, 0) AS sales_share
FROM (
    SELECT country, order_year, customer_id, coalesce(sum(amount), 0)::BIGINT AS total_sales
    FROM dated_lines
    JOIN (SELECT DISTINCT customer_id, country FROM dim_customers) USING (customer_id)
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country, order_year)
QUALIFY sales_rank <= 10
