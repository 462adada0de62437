WITH loaded AS (SELECT * EXCLUDE (dwh_create_date) FROM silver_customers),
decided AS (
    SELECT
        loaded AS stored_row,
        later AS later_row,
        CASE
            WHEN loaded.cst_id IS NULL THEN 'inserted'
            WHEN later.cst_id IS NULL OR loaded IS NOT DISTINCT FROM later THEN 'unchanged'
            WHEN coalesce(later.cst_create_date, '-infinity') < loaded.cst_create_date THEN 'stale'
            ELSE 'updated'
        END AS outcome
    FROM loaded
    FULL JOIN later_customers AS later ON later.cst_id = loaded.cst_id
)
SELECT unnest(if(outcome IN ('inserted', 'updated'), later_row, stored_row)), outcome
FROM decided
