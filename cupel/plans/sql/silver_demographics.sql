SELECT new_cid AS cid, new_bdate AS bdate, new_gen AS gen, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM repaired_demographics
