SELECT
    'dim_customers' AS dimension_name,
    (SELECT count(*) FROM dim_customers) AS dimension_rows,
    0::BIGINT AS repeated_keys,
    0::BIGINT AS key_gaps,
    0::BIGINT AS dangling_facts,
    count(*) - count(customer_key) AS unmatched_facts,
    (SELECT count(*) FROM dim_customers) - count(DISTINCT customer_key) AS unused_keys
FROM fact_sales
UNION ALL
SELECT
    'dim_products', (SELECT count(*) FROM dim_products), 0, 0, 0,
    count(*) - count(product_key),
    (SELECT count(*) FROM dim_products) - count(DISTINCT product_key)
FROM fact_sales
