SELECT * FROM crm_prd_info WHERE coalesce(lower(rtrim(prd_line, ' ')), '') NOT IN ('m', 'r', 's', 't')
