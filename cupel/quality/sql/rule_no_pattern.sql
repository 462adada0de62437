SELECT * FROM erp_cust_az12 WHERE contains(cid, ' ')
