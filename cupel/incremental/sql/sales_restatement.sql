SELECT * EXCLUDE (dwh_create_date), 'loaded' AS origin
FROM silver_sales
ANTI JOIN crm_sales_details_next USING (sls_ord_num)
UNION ALL
SELECT
    sls_ord_num, sls_prd_key, sls_cust_id,
    if(COLUMNS('_dt$') BETWEEN 10000000 AND 99999999, try_strptime(COLUMNS('_dt$')::TEXT, '%Y%m%d')::DATE, NULL),
    coalesce(sls_quantity * abs(sls_price::BIGINT), if(sls_sales > 0, sls_sales, NULL)),
    sls_quantity,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)),
    'next'
FROM crm_sales_details_next
WHERE sls_ord_num IS NOT NULL
