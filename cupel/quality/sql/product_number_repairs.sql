SELECT sls_prd_key AS product_number, min(prd_key) AS suggested_number, line_count, sales_amount
FROM (
    SELECT sls_prd_key, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM dq_sales_product_exists
    GROUP BY ALL
)
JOIN silver_products ON upper(trim(prd_key, ' ')) = upper(trim(sls_prd_key, ' '))
GROUP BY ALL
