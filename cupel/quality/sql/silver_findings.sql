SELECT check_id FROM dq_customer_rules WHERE layer = 'silver'
UNION ALL SELECT check_id FROM dq_product_rules WHERE layer = 'silver'
UNION ALL SELECT check_id FROM dq_demographics_rules WHERE layer = 'silver'
UNION ALL SELECT check_id FROM dq_location_rules WHERE layer = 'silver'
UNION ALL SELECT check_id FROM dq_category_rules
UNION ALL SELECT check_id FROM sales_violations
UNION ALL SELECT check_id FROM dq_value_lists
UNION ALL SELECT check_id FROM dq_duplicate_keys
UNION ALL SELECT check_id FROM dq_erp_customer_exists
UNION ALL SELECT '2.8' FROM dq_product_version_unique
UNION ALL SELECT '2.9' FROM dq_product_continuity
UNION ALL SELECT '3.9' FROM dq_sales_line_unique
UNION ALL SELECT '6.3' FROM dq_product_category_exists
UNION ALL SELECT '1.10' FROM silver_customers
UNION ALL SELECT '2.10' FROM silver_products
UNION ALL SELECT '3.10' FROM silver_sales
UNION ALL SELECT '4.7' FROM silver_demographics
UNION ALL SELECT '5.7' FROM silver_locations
UNION ALL SELECT '6.5' FROM silver_categories
