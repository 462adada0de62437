SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_number) AS order_count,
        coalesce(sum(amount), 0)::BIGINT AS total_sales
    FROM dated_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
