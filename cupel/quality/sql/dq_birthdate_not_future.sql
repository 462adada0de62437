SELECT * EXCLUDE (check_id) FROM dq_demographics_rules WHERE check_id = '4.3'
