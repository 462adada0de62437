SELECT '6.2' AS check_id, * FROM erp_px_cat_g1v2 WHERE id IS NULL
UNION ALL
SELECT '6.4', * FROM erp_px_cat_g1v2 WHERE '' IN (coalesce(trim(cat, ' '), ''), coalesce(trim(subcat, ' '), ''))
