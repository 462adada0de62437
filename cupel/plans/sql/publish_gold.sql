SELECT
    order_number, order_date, sales_amount, quantity,
    customer_key, customer_number, country, gender, marital_status,
    product_key, product_name, category, subcategory, product_line
FROM joined_star
