SELECT sls_order_dt, ordered AS cleaned, count(*) AS row_count FROM repaired_sales GROUP BY ALL
