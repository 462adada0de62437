SELECT *, lead(prd_start_dt) OVER history AS next_start_dt
FROM (SELECT prd_id, prd_key, prd_start_dt::DATE AS prd_start_dt, prd_end_dt::DATE AS prd_end_dt FROM crm_prd_info)
WINDOW history AS (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_end_dt NULLS FIRST)
QUALIFY next_start_dt - prd_end_dt <> 1
