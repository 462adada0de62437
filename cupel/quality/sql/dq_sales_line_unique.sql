SELECT sls_ord_num, sls_prd_key, sls_cust_id, count(*) AS duplicate_count
FROM crm_sales_details
GROUP BY ALL
HAVING duplicate_count > 1
