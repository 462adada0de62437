SELECT
    customer_id,
    count(*) AS purchase_days,
    avg(gap) AS mean_gap,
    median(gap)::DOUBLE AS median_gap,
    max(gap)::INT AS max_gap,
    DATE '2025-01-01' - max(order_date) > max_gap AS overdue
FROM (
    SELECT
        customer_id, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM dated_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, order_date
)
GROUP BY customer_id
HAVING purchase_days > 1
