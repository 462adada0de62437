WITH RECURSIVE links AS (
    SELECT DISTINCT a.cst_id AS near, b.cst_id AS far
    FROM crm_cust_info AS a
    JOIN crm_cust_info AS b USING (cst_key)
    WHERE trim(cst_key, ' ') <> '' AND a.cst_id <> b.cst_id
),
reached AS (
    SELECT cst_id AS customer_id, cst_id AS other FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION
    SELECT customer_id, far FROM reached JOIN links ON near = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
