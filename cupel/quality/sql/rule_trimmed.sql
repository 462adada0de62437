SELECT * FROM crm_sales_details WHERE sls_prd_key <> trim(sls_prd_key, ' ')
