SELECT cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, count(*) AS row_count
FROM silver_customers
LEFT JOIN silver_demographics ON cid = cst_key
GROUP BY ALL
