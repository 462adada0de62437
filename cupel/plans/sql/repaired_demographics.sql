SELECT
    *,
    if(upper(cid[1:3]) = 'NAS', cid[4:], cid) AS new_cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS new_bdate,
    coalesce(MAP {'': 'n/a', 'M': 'Male', 'F': 'Female'}[upper(rtrim(coalesce(gen, ''), ' '))], gen) AS new_gen
FROM erp_cust_az12
