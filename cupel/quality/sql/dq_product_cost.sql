SELECT * EXCLUDE (dwh_create_date) FROM silver_products WHERE coalesce(prd_cost < 0, true)
