WITH nodes AS (
    SELECT
        (3 - bit_count(grouping(category, subcategory, product_line)))::INT AS depth,
        category, subcategory, product_line,
        count(*) AS line_count,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM joined_star
    GROUP BY ROLLUP (category, subcategory, product_line)
    HAVING line_count > 0
)
SELECT node.*, node.total_sales / nullif(parent.total_sales, 0) AS parent_share
FROM nodes AS node
LEFT JOIN nodes AS parent
    ON parent.depth = node.depth - 1
    AND (parent.depth < 1 OR parent.category IS NOT DISTINCT FROM node.category)
    AND (parent.depth < 2 OR parent.subcategory IS NOT DISTINCT FROM node.subcategory)
