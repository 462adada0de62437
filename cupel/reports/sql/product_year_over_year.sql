WITH yearly AS (
    SELECT product_number, order_year, coalesce(sum(amount), 0)::BIGINT AS total_sales
    FROM dated_lines
    WHERE product_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    previous.total_sales AS previous_sales,
    this.total_sales - previous.total_sales AS sales_change,
    avg(this.total_sales) OVER (PARTITION BY this.product_number) AS average_sales,
    rank() OVER (PARTITION BY this.order_year ORDER BY this.total_sales DESC) AS year_rank
FROM yearly AS this
LEFT JOIN yearly AS previous
    ON previous.product_number = this.product_number AND previous.order_year = this.order_year - 1
