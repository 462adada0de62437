WITH sources AS (
    SELECT
        year(ordered)::INT AS order_year,
        count(*) AS bronze_rows,
        coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
        coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM repaired_sales
    GROUP BY ALL
),
facts AS (
    SELECT
        year(order_date) AS fact_year,
        count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        count(*) - count(customer_key) AS no_customer_rows,
        count(*) - count(product_key) AS no_product_rows
    FROM fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_year)
FROM sources
JOIN facts ON order_year IS NOT DISTINCT FROM fact_year
