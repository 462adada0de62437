SELECT lines.* EXCLUDE (customer_id), customer_key
FROM project_rename AS lines
LEFT JOIN dim_customers USING (customer_id)
