SELECT layer, cst_id, count(*) AS duplicate_count FROM customer_layers GROUP BY ALL HAVING duplicate_count > 1
