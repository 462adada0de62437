SELECT * FROM customer_layers WHERE cst_id IS NULL
