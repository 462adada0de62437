WITH days AS (
    SELECT DISTINCT delivery_date, dense_rank() OVER (ORDER BY delivery_date DESC) AS age FROM feed_lines
),
records AS (
    SELECT
        feed,
        split_part(line_text, ',', 1) AS record_key,
        coalesce(list(line_text ORDER BY line_text) FILTER (age = 2), []) AS earlier,
        coalesce(list(line_text ORDER BY line_text) FILTER (age = 1), []) AS later
    FROM judged_lines
    JOIN days USING (delivery_date)
    WHERE verdict = 'accepted'
    GROUP BY ALL
)
SELECT
    feed, record_key,
    CASE WHEN len(earlier) = 0 THEN 'insert' WHEN len(later) = 0 THEN 'delete' ELSE 'update' END AS change_type,
    len(earlier) AS old_lines,
    len(later) AS new_lines
FROM records
WHERE earlier <> later
