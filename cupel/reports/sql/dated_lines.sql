SELECT
    sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS amount, sls_quantity AS quantity,
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    year(sls_order_dt)::INT AS order_year
FROM silver_sales
WHERE sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2025-01-01'
