SELECT * EXCLUDE (check_id) FROM dq_category_rules WHERE check_id = '6.2'
