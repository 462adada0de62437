SELECT cid, cntry FROM dq_erp_customer_exists WHERE check_id = '5.1'
