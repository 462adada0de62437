SELECT row_number() OVER (ORDER BY cst_id) AS customer_key, * EXCLUDE (dwh_create_date) FROM silver_customers
