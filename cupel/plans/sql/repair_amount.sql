SELECT sls_sales, sls_quantity, sls_price, amount AS cleaned, count(*) AS row_count FROM repaired_sales GROUP BY ALL
