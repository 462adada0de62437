WITH stopped AS (
    SELECT *, (
        SELECT if(count(*) > 0, 3, 7)
        FROM repaired_sales
        WHERE sls_order_dt BETWEEN 10000000 AND 99999999 AND ordered IS NULL
            OR sls_ship_dt BETWEEN 10000000 AND 99999999 AND shipped IS NULL
            OR sls_due_dt BETWEEN 10000000 AND 99999999 AND due IS NULL
    ) AS stop
    FROM table_sizes
)
SELECT
    1 AS attempt,
    'silver.' || feed AS table_name,
    CASE WHEN step < stop THEN 'loaded' WHEN step = stop THEN 'failed' ELSE 'skipped' END AS status,
    if(step < stop, silver_rows, 0) AS rows_in_table
FROM stopped
UNION ALL
SELECT 2, 'silver.' || feed, if(step < stop, 'kept', 'loaded'), silver_rows
FROM stopped
