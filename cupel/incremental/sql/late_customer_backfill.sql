SELECT
    sls_cust_id AS customer_id,
    if(later.cst_id IS NULL, 'waiting', 'released') AS status,
    later.cst_key AS customer_number,
    count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_sales
ANTI JOIN crm_cust_info AS known ON known.cst_id = sls_cust_id
LEFT JOIN later_customers AS later ON later.cst_id = sls_cust_id
GROUP BY ALL
