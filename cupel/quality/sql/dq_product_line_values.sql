SELECT column_value AS prd_line FROM dq_value_lists WHERE check_id = '2.4'
