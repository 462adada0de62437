SELECT * EXCLUDE (dwh_create_date) FROM silver_products WHERE prd_start_dt > prd_end_dt
