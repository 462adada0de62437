SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, sls_quantity * abs(sls_price) AS expected_sales
FROM sales_violations
WHERE check_id = '3.6'
