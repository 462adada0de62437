SELECT prd_key, prd_start_dt, count(*) AS duplicate_count
FROM silver_products
GROUP BY ALL
HAVING duplicate_count > 1
