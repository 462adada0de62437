WITH compared AS (
    SELECT 'crm_cust_info' AS table_name, unnest([
        ('cst_firstname', raw.cst_firstname, cleaned.cst_firstname),
        ('cst_lastname', raw.cst_lastname, cleaned.cst_lastname),
        ('cst_marital_status', raw.cst_marital_status, cleaned.cst_marital_status),
        ('cst_gndr', raw.cst_gndr, cleaned.cst_gndr)
    ]) AS pair
    FROM latest_customer_records AS raw
    JOIN silver_customers AS cleaned USING (cst_id)
    UNION ALL
    SELECT 'crm_prd_info', unnest([
        ('prd_cost', prd_cost::TEXT, coalesce(prd_cost, 0)::TEXT),
        ('prd_line', prd_line, if(upper(trim(prd_line, ' ')) IN ('M', 'R', 'S', 'T'), 'a label', 'n/a')),
        ('prd_end_dt', prd_end_dt::DATE::TEXT, valid_until::TEXT)
    ])
    FROM closed_product_versions
    UNION ALL
    SELECT 'crm_sales_details', unnest([
        ('sls_order_dt', sls_order_dt::TEXT, strftime(ordered, '%Y%m%d')),
        ('sls_ship_dt', sls_ship_dt::TEXT, strftime(shipped, '%Y%m%d')),
        ('sls_due_dt', sls_due_dt::TEXT, strftime(due, '%Y%m%d')),
        ('sls_sales', sls_sales::TEXT, amount::TEXT),
        ('sls_price', sls_price::TEXT, price::TEXT)
    ])
    FROM repaired_sales
    UNION ALL
    SELECT 'erp_cust_az12', unnest([
        ('cid', cid, new_cid), ('bdate', bdate::TEXT, new_bdate::TEXT), ('gen', gen, new_gen)
    ])
    FROM repaired_demographics
    UNION ALL
    SELECT 'erp_loc_a101', unnest([('cid', cid, new_cid), ('cntry', cntry, new_cntry)])
    FROM repaired_locations
),
declared(table_name, column_name) AS (
    SELECT 'crm_cust_info', unnest(['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr'])
    UNION ALL SELECT 'crm_prd_info', unnest(['prd_cost', 'prd_line', 'prd_end_dt'])
    UNION ALL
    SELECT 'crm_sales_details', unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price'])
    UNION ALL SELECT 'erp_cust_az12', unnest(['cid', 'bdate', 'gen'])
    UNION ALL SELECT 'erp_loc_a101', unnest(['cid', 'cntry'])
)
SELECT
    declared.table_name,
    column_name,
    count(pair[3]) FILTER (pair[2] IS NULL) AS filled,
    count(pair[2]) FILTER (pair[3] IS NULL) AS nulled,
    count(pair[1]) FILTER (pair[2] <> pair[3]) AS changed,
    count(pair[1]) FILTER (pair[2] IS NOT DISTINCT FROM pair[3]) AS unchanged
FROM declared
LEFT JOIN compared ON compared.table_name = declared.table_name AND pair[1] = column_name
GROUP BY ALL
