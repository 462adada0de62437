SELECT * FROM crm_sales_details WHERE coalesce(sls_price, 0) <= 0
