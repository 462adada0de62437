WITH layers AS (
    SELECT 'bronze' AS layer, * FROM erp_cust_az12
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM silver_demographics
)
SELECT layer, test[1] AS check_id, cid, bdate, gen
FROM (
    SELECT *, unnest([
        ('4.3', bdate > DATE '2025-01-01'),
        ('4.4', bdate < DATE '1924-01-01'),
        ('4.6', coalesce(lower(rtrim(gen, ' ')), '') NOT IN ('male', 'female', 'n/a'))
    ]) AS test
    FROM layers
)
WHERE test[2]
