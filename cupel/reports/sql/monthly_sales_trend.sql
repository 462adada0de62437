WITH marked AS (
    SELECT *, order_month = min(order_month) OVER (PARTITION BY customer_id) AS in_first_month FROM dated_lines
),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM dated_lines
),
monthly AS (
    SELECT
        order_month,
        count(DISTINCT order_number) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT customer_id) FILTER (in_first_month) AS new_customers,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(amount), 0)::BIGINT AS total_sales
    FROM calendar
    LEFT JOIN marked USING (order_month)
    GROUP BY order_month
)
SELECT
    *,
    (sum(total_sales) OVER (PARTITION BY year(order_month) ORDER BY order_month))::BIGINT AS year_to_date_sales,
    total_sales / nullif(lag(total_sales, 12) OVER (ORDER BY order_month), 0) AS yearly_ratio
FROM monthly
