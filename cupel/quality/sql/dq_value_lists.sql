SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY column_value) AS sort_position
FROM (
    SELECT '1.5', 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION SELECT '1.7', 'cst_gndr', cst_gndr FROM silver_customers
    UNION SELECT '2.4', 'prd_line', prd_line FROM silver_products
    UNION SELECT '4.5', 'gen', gen FROM silver_demographics
    UNION SELECT '5.4', 'cntry', cntry FROM silver_locations
) AS listed(check_id, column_name, column_value)
