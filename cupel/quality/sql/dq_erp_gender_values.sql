SELECT column_value AS gen FROM dq_value_lists WHERE check_id = '4.5'
