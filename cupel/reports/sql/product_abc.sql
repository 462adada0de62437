WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(total_sales) OVER best_first AS upto,
        sum(total_sales) OVER () AS grand_total
    FROM (SELECT sls_prd_key AS product_number, sum(sls_sales)::BIGINT AS total_sales FROM silver_sales GROUP BY ALL)
    WHERE product_number IS NOT NULL AND total_sales > 0
    WINDOW best_first AS (ORDER BY total_sales DESC, product_number)
)
SELECT
    product_number, total_sales, sales_rank,
    upto / grand_total AS cumulative_share,
    CASE
        WHEN 100 * (upto - total_sales) < 80 * grand_total THEN 'A'
        WHEN 100 * (upto - total_sales) < 95 * grand_total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
