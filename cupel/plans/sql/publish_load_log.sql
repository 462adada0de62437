WITH plan AS (
    SELECT DISTINCT delivery_date, feeds.feed
    FROM feed_lines, unnest(
        ['crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2']
    ) AS feeds(feed)
),
tallies AS (
    SELECT
        delivery_date, feed,
        count(*) FILTER (verdict = 'accepted') AS accepted,
        count(DISTINCT TRY_CAST(split_part(line_text, ',', 1) AS BIGINT)) FILTER (verdict = 'accepted') AS ids,
        count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected,
        min({file: file_path, line: line_no, reason: verdict}) FILTER (verdict NOT IN ('accepted', 'skipped')) AS bad
    FROM plan
    LEFT JOIN judged_lines USING (delivery_date, feed)
    GROUP BY ALL
),
loads(delivery_date, table_name, rows_read, rows_written, rows_rejected, bad) AS (
    SELECT delivery_date, 'bronze.' || feed, accepted + rejected, accepted, rejected, bad FROM tallies
    UNION ALL
    SELECT delivery_date, 'silver.' || feed, accepted, if(feed = 'crm_cust_info', ids, accepted), 0, NULL FROM tallies
)
SELECT
    * EXCLUDE (bad),
    rows_written - lag(rows_written) OVER (PARTITION BY table_name ORDER BY delivery_date) AS row_change,
    bad.file AS first_bad_file, bad.line AS first_bad_line, bad.reason AS first_bad_reason
FROM loads
