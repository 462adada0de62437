SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, lead(prd_start_dt) OVER history AS next_start_dt
FROM silver_products
WINDOW history AS (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line,
        prd_end_dt NULLS FIRST
)
QUALIFY next_start_dt - prd_end_dt <> 1
