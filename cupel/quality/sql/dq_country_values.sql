SELECT column_value AS cntry FROM dq_value_lists WHERE check_id = '5.4'
