WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_items)
SELECT
    a.product AS product_a, b.product AS product_b,
    count(*) AS pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) / a.baskets AS confidence_a,
    count(*) / b.baskets AS confidence_b,
    count(*) * (SELECT count(DISTINCT basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 3
