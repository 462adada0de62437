SELECT unnest(failed) AS check_id, * EXCLUDE (failed)
FROM checked_sales
