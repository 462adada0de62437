SELECT
    * EXCLUDE (dwh_create_date),
    [test[1] FOR test IN [
        ('3.1', (sls_prd_key IN (SELECT prd_key FROM silver_products)) IS NOT TRUE),
        ('3.2', (sls_cust_id IN (SELECT cst_id FROM silver_customers)) IS NOT TRUE),
        ('3.3', (sls_ord_num || sls_prd_key || sls_cust_id) IS NULL),
        (
            '3.4',
            least(sls_order_dt, sls_ship_dt, sls_due_dt) < DATE '1900-01-01'
                OR greatest(sls_order_dt, sls_ship_dt, sls_due_dt) > DATE '2025-01-01'
        ),
        ('3.5', sls_order_dt > least(sls_ship_dt, sls_due_dt)),
        ('3.6', coalesce(sls_sales, 0) <= 0 OR sls_sales <> sls_quantity * abs(sls_price)),
        ('3.7', coalesce(sls_quantity, 0) <= 0),
        ('3.8', coalesce(sls_price, 0) <= 0)
    ] IF test[2]] AS failed
FROM silver_sales
