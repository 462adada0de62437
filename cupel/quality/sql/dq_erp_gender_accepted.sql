SELECT cid, bdate, gen FROM dq_demographics_rules WHERE check_id = '4.6' AND layer = 'silver'
