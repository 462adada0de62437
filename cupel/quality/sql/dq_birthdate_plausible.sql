SELECT cid, bdate, gen FROM dq_demographics_rules WHERE check_id = '4.4' AND layer = 'silver'
