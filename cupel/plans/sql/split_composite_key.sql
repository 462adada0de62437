SELECT prd_key, replace(prd_key[1:5], '-', '_') AS cat_id, prd_key[7:] AS product_number, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
