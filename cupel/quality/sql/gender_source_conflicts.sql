SELECT
    cst_id, cst_key, cst_gndr AS crm_gender,
    count(*) FILTER (lower(rtrim(gen, ' ')) <> lower(cst_gndr)) AS conflicting_records,
    count(*) FILTER (lower(rtrim(gen, ' ')) = lower(cst_gndr)) AS agreeing_records
FROM silver_customers
JOIN silver_demographics ON cid = cst_key
WHERE cst_gndr <> 'n/a' AND lower(rtrim(gen, ' ')) IN ('male', 'female')
GROUP BY ALL
HAVING conflicting_records > 0
