SELECT * FROM customer_layers WHERE coalesce(lower(rtrim(cst_gndr, ' ')), '') NOT IN ('male', 'female', 'n/a')
