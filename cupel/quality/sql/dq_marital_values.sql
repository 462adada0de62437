SELECT column_value AS cst_marital_status FROM dq_value_lists WHERE check_id = '1.5'
