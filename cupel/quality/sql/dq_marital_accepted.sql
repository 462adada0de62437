SELECT *
FROM customer_layers
WHERE coalesce(lower(rtrim(cst_marital_status, ' ')), '') NOT IN ('married', 'single', 'n/a')
