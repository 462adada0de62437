SELECT layer, cst_id, checked_value AS cst_firstname FROM dq_customer_rules WHERE check_id = '1.3'
