WITH plan AS (
    SELECT DISTINCT delivery_date, step, steps.feed
    FROM feed_lines, (
        VALUES (1, 'crm_cust_info'), (2, 'crm_prd_info'), (3, 'crm_sales_details'), (4, 'erp_cust_az12'),
            (5, 'erp_loc_a101'), (6, 'erp_px_cat_g1v2')
    ) AS steps(step, feed)
),
tallies AS (
    SELECT
        delivery_date, step, feed,
        count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected
    FROM plan
    LEFT JOIN judged_lines USING (delivery_date, feed)
    GROUP BY ALL
),
stops AS (
    SELECT *, coalesce(min(step) FILTER (rejected > 0) OVER (PARTITION BY delivery_date), 7) AS stop
    FROM tallies
)
SELECT
    delivery_date,
    feed AS table_name,
    CASE WHEN step < stop THEN 'loaded' WHEN step = stop THEN 'failed' ELSE 'skipped' END AS status,
    if(step < stop, accepted, 0) AS rows_written,
    coalesce(
        last_value(if(step < stop, accepted, NULL) IGNORE NULLS) OVER (PARTITION BY feed ORDER BY delivery_date), 0
    ) AS rows_in_table
FROM stops
