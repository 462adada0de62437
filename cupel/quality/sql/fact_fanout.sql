WITH repeated AS (
    SELECT dimension_name, natural_key, count(*) AS dimension_rows
    FROM (
        SELECT 'customer', customer_id::TEXT FROM dim_customers
        UNION ALL SELECT 'product', product_number FROM dim_products
    ) AS keyed(dimension_name, natural_key)
    WHERE natural_key IS NOT NULL
    GROUP BY ALL
    HAVING dimension_rows > 1
),
sold(dimension_name, natural_key, one, amount) AS (
    SELECT 'customer', sls_cust_id::TEXT, 1, sls_sales FROM silver_sales
    UNION ALL SELECT 'product', sls_prd_key, 1, sls_sales FROM silver_sales
)
SELECT
    dimension_name, natural_key, dimension_rows,
    count(one) AS line_count,
    count(one) * (dimension_rows - 1) AS extra_rows,
    coalesce(sum(amount), 0)::BIGINT * (dimension_rows - 1) AS extra_amount
FROM repeated
LEFT JOIN sold USING (dimension_name, natural_key)
GROUP BY dimension_name, natural_key, dimension_rows
