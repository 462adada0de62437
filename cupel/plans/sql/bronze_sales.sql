SELECT
    f[1] AS sls_ord_num, f[2] AS sls_prd_key, f[3]::BIGINT AS sls_cust_id,
    f[4]::INT AS sls_order_dt, f[5]::INT AS sls_ship_dt, f[6]::INT AS sls_due_dt,
    f[7]::INT AS sls_sales, f[8]::INT AS sls_quantity, f[9]::INT AS sls_price
FROM (
    SELECT [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f
    FROM judged_lines
    WHERE feed = 'crm_sales_details'
    QUALIFY delivery_date = max(delivery_date) OVER () AND verdict = 'accepted'
)
