SELECT column_value AS cst_gndr FROM dq_value_lists WHERE check_id = '1.7'
