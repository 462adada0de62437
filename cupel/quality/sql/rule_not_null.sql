SELECT * FROM crm_cust_info WHERE cst_id IS NULL OR cst_key IS NULL
