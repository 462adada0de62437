SELECT cid, cntry FROM dq_country_no_codes WHERE layer = 'bronze'
