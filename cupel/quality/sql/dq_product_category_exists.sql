SELECT cat_id FROM silver_products WHERE cat_id IS NOT NULL
EXCEPT
SELECT id FROM silver_categories
