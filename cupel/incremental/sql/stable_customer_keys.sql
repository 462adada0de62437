SELECT
    customer_id,
    row_number() OVER (ORDER BY first_load, customer_id) AS stable_key,
    first_load,
    row_number() OVER (ORDER BY customer_id) AS rebuilt_key
FROM (
    SELECT cst_id AS customer_id, min(load_no) AS first_load
    FROM (SELECT cst_id, 1 AS load_no FROM crm_cust_info UNION ALL SELECT cst_id, 2 FROM crm_cust_info_next)
    WHERE cst_id IS NOT NULL
    GROUP BY ALL
)
