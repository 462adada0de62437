SELECT
    row_number() OVER (
        ORDER BY order_date NULLS FIRST, order_number NULLS FIRST, product_key NULLS FIRST, customer_key NULLS FIRST,
            shipping_date NULLS FIRST, due_date NULLS FIRST, sales_amount NULLS FIRST, quantity NULLS FIRST,
            price NULLS FIRST
    ) AS sales_key,
    *,
    year(order_date)::INT AS order_year
FROM fact_sales
