SELECT * FROM latest_customer_records
