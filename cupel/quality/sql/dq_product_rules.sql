SELECT layer, test[1] AS check_id, prd_id, prd_key, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM (
    SELECT *, unnest([
        ('2.2', prd_id IS NULL),
        ('2.3', coalesce(prd_cost < 0, true)),
        ('2.5', coalesce(lower(rtrim(prd_line, ' ')), '') NOT IN ('mountain', 'road', 'other sales', 'touring', 'n/a')),
        ('2.6', prd_end_dt < prd_start_dt),
        ('2.7', prd_start_dt IS NULL)
    ]) AS test
    FROM product_layers
)
WHERE test[2]
