WITH numbered AS (
    SELECT grp || '.' || number AS check_id, number = size AS is_last
    FROM (VALUES (1, 10), (2, 10), (3, 10), (4, 7), (5, 7), (6, 5)) AS sizes(grp, size), range(1, 11) AS numbers(number)
    WHERE number <= size
)
SELECT
    check_id,
    CASE
        WHEN is_last OR check_id IN ('1.5', '1.7', '2.4', '4.5', '5.4') THEN 'review'
        WHEN check_id IN ('1.9', '2.7', '2.8', '3.9', '4.4', '6.4') THEN 'advisory'
        ELSE 'empty'
    END AS expectation,
    coalesce(found, 0) AS result_rows,
    if(expectation = 'review', NULL, result_rows = 0) AS passed
FROM numbered
LEFT JOIN (SELECT check_id, count(*) AS found FROM silver_findings GROUP BY ALL) USING (check_id)
