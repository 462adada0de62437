SELECT
    delivery_date, feed,
    count(DISTINCT file_path) AS file_count,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected_lines,
    count(*) FILTER (verdict = 'skipped') AS skipped_lines
FROM judged_lines
GROUP BY ALL
