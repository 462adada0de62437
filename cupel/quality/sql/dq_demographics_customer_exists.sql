SELECT cid, bdate, gen FROM dq_erp_customer_exists WHERE check_id = '4.1'
