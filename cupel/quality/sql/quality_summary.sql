SELECT quality_check, count(silver_findings.check_id) AS issue_count
FROM (
    VALUES ('1.1', 'Duplicate Customer IDs'), ('2.1', 'Duplicate Product IDs'), ('3.1', 'Orphan Sales Product Keys'),
        ('3.2', 'Orphan Sales Customer IDs'), ('3.6', 'Invalid Sales Amounts'), ('3.7', 'Invalid Sales Quantities'),
        ('3.8', 'Invalid Sales Prices'), ('4.3', 'Future Birth Dates'), ('1.8', 'Invalid CRM Gender Values'),
        ('1.6', 'Invalid CRM Marital Status Values')
) AS labels(check_id, quality_check)
LEFT JOIN silver_findings ON silver_findings.check_id = labels.check_id
GROUP BY ALL
UNION ALL
SELECT 'Missing Product Categories', count(*)
FROM silver_products
SEMI JOIN dq_product_category_exists USING (cat_id)
