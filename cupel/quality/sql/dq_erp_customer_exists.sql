SELECT check_id, cid, bdate, gen, cntry
FROM (
    SELECT '4.1' AS check_id, * FROM silver_demographics
    UNION ALL BY NAME
    SELECT '5.1' AS check_id, * FROM silver_locations
)
ANTI JOIN silver_customers ON cst_key = cid
