WITH RECURSIVE occurrences AS (
    SELECT basket, [product] AS products FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, product) AS grown
    FROM occurrences
    JOIN basket_items USING (basket)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10
),
found AS (
    SELECT products, len(products)::INT AS set_size, count(*) AS order_count
    FROM occurrences
    WHERE len(products) > 1
    GROUP BY ALL
)
SELECT
    *,
    NOT EXISTS (
        SELECT 1 FROM found AS larger
        WHERE larger.set_size > found.set_size AND list_has_all(larger.products, found.products)
    ) AS is_maximal
FROM found
