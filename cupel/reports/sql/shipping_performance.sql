SELECT
    country, order_month,
    count(*) AS line_count,
    count(*) FILTER (shipping_date > due_date) AS late_lines,
    late_lines / line_count AS late_share,
    avg(shipping_date - order_date) AS mean_days,
    list_sort(list(shipping_date - order_date))[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM dated_lines
LEFT JOIN (SELECT DISTINCT customer_id, country FROM dim_customers) USING (customer_id)
WHERE due_date IS NOT NULL AND shipping_date BETWEEN order_date AND DATE '2025-01-01'
GROUP BY country, order_month
