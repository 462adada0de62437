WITH used AS (
    SELECT *, coalesce(shipping_date, DATE '2025-01-02') AS closed FROM dated_lines WHERE closed >= order_date
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS backlog_date FROM used
)
SELECT
    backlog_date,
    count(order_date) AS open_lines,
    coalesce(sum(amount), 0)::BIGINT AS open_amount,
    count(*) FILTER (due_date < backlog_date) AS overdue_lines
FROM calendar
LEFT JOIN used ON order_date <= backlog_date AND backlog_date < closed
GROUP BY backlog_date
