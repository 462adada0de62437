SELECT *
FROM product_layers
WHERE coalesce(lower(rtrim(prd_line, ' ')), '') NOT IN ('mountain', 'road', 'other sales', 'touring', 'n/a')
