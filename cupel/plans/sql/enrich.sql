SELECT products.* EXCLUDE (dwh_create_date), cat, subcat, maintenance
FROM silver_products AS products
LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
