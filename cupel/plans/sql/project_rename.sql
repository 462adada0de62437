SELECT *
FROM crm_sales_details AS named(
    order_number, product_number, customer_id, order_date, shipping_date, due_date, sales_amount, quantity, price
)
