SELECT * FROM crm_sales_details WHERE coalesce(sls_sales, 0) <= 0 OR sls_sales <> sls_quantity * abs(sls_price::BIGINT)
