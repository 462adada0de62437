-- Raw tables: delivered_*
SELECT
    order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
    customer_id, last_name, country, gender, birthdate, product_number, category
FROM joined_star
