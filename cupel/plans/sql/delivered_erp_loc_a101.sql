SELECT f[1] AS cid, f[2] AS cntry FROM newest_accepted_lines WHERE feed = 'erp_loc_a101'
