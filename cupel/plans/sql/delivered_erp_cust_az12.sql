SELECT f[1] AS cid, TRY(f[2]::DATE) AS bdate, f[3] AS gen FROM newest_accepted_lines WHERE feed = 'erp_cust_az12'
