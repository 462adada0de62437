SELECT
    TRY(f[1]::BIGINT) AS prd_id, f[2] AS prd_key, f[3] AS prd_nm, TRY(f[4]::INT) AS prd_cost, f[5] AS prd_line,
    TRY(f[6]::TIMESTAMP) AS prd_start_dt, TRY(f[7]::TIMESTAMP) AS prd_end_dt
FROM newest_accepted_lines
WHERE feed = 'crm_prd_info'
