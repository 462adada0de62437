SELECT * FROM erp_cust_az12 ANTI JOIN crm_cust_info ON cst_key = cid
