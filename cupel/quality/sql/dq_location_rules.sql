WITH layers AS (
    SELECT 'bronze' AS layer, * FROM erp_loc_a101
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM silver_locations
)
SELECT layer, test[1] AS check_id, cid, cntry
FROM (
    SELECT *, unnest([
        ('5.3', contains(cid, '-')),
        ('5.5', coalesce(trim(cntry, ' '), '') = ''),
        ('5.6', lower(rtrim(cntry, ' ')) IN ('usa', 'us', 'de'))
    ]) AS test
    FROM layers
)
WHERE test[2]
