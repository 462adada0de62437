SELECT *
FROM (
    SELECT
        sls_ord_num, product_key, customer_key, sls_order_dt, sls_ship_dt, sls_due_dt,
        sls_sales, sls_quantity, sls_price
    FROM silver_sales
    LEFT JOIN dim_customers ON customer_id = sls_cust_id
    LEFT JOIN dim_products ON product_number = sls_prd_key
) AS named(order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price)
