WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    coalesce(sum(amount), 0)::BIGINT AS total_sales
FROM dated_lines
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, order_month, cohort_size
