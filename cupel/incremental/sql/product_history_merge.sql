WITH merged AS (
    SELECT *, 'loaded' AS origin FROM crm_prd_info ANTI JOIN crm_prd_info_next USING (prd_id)
    UNION ALL
    SELECT *, 'next' FROM crm_prd_info_next WHERE prd_id IS NOT NULL
)
SELECT
    prd_id,
    replace(prd_key[1:5], '-', '_') AS cat_id,
    prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'n/a'
    ) AS prd_line,
    prd_start_dt::DATE AS prd_start_dt,
    lead(merged.prd_start_dt::DATE) OVER (
        PARTITION BY merged.prd_key
        ORDER BY merged.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, merged.prd_cost NULLS FIRST,
            merged.prd_line NULLS FIRST, merged.prd_end_dt NULLS FIRST
    ) - 1 AS prd_end_dt,
    origin
FROM merged
