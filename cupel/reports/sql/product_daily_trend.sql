SELECT
    *,
    (sum(total_sales) OVER (history RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS sales_7d,
    (sum(total_sales) OVER (history RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS sales_28d,
    (sum(total_sales) OVER history)::BIGINT AS running_sales
FROM (
    SELECT
        product_number, order_date,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(amount), 0)::BIGINT AS total_sales
    FROM dated_lines
    WHERE product_number IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY product_number ORDER BY order_date)
