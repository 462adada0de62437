SELECT layer, cst_id, checked_value AS cst_lastname FROM dq_customer_rules WHERE check_id = '1.4'
