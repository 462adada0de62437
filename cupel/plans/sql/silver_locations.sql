SELECT new_cid AS cid, new_cntry AS cntry, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM repaired_locations
