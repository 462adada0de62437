SELECT 'bronze' AS layer, * REPLACE (prd_start_dt::DATE AS prd_start_dt, prd_end_dt::DATE AS prd_end_dt)
FROM crm_prd_info
UNION ALL BY NAME
SELECT 'silver' AS layer, * EXCLUDE (dwh_create_date) FROM silver_products
