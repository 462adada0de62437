SELECT
    f[1] AS sls_ord_num, f[2] AS sls_prd_key, TRY(f[3]::BIGINT) AS sls_cust_id,
    TRY(f[4]::INT) AS sls_order_dt, TRY(f[5]::INT) AS sls_ship_dt, TRY(f[6]::INT) AS sls_due_dt,
    TRY(f[7]::INT) AS sls_sales, TRY(f[8]::INT) AS sls_quantity, TRY(f[9]::INT) AS sls_price
FROM newest_accepted_lines
WHERE feed = 'crm_sales_details'
