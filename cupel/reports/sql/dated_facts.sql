SELECT * FROM fact_sales WHERE order_date BETWEEN DATE '1900-01-01' AND DATE '2025-01-01'
