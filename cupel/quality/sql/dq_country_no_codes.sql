SELECT * EXCLUDE (check_id) FROM dq_location_rules WHERE check_id = '5.6'
