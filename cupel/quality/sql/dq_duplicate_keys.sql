SELECT check_id, key_value, count(*) AS duplicate_count
FROM (
    SELECT '1.1', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT '1.9', cst_key FROM silver_customers WHERE cst_key IS NOT NULL
    UNION ALL SELECT '2.1', prd_id::TEXT FROM silver_products
    UNION ALL SELECT '4.2', cid FROM silver_demographics
    UNION ALL SELECT '5.2', cid FROM silver_locations
    UNION ALL SELECT '6.1', id FROM silver_categories
) AS keyed(check_id, key_value)
GROUP BY ALL
HAVING duplicate_count > 1
