SELECT * FROM sales_violations WHERE check_id IN ('3.3', '3.4', '3.5', '3.7', '3.8')
