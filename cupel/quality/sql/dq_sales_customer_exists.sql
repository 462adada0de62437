SELECT * EXCLUDE (check_id) FROM sales_violations WHERE check_id = '3.2'
