SELECT
    * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(
            MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'n/a'
        ) AS cst_marital_status,
        coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
    ),
    lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - 1 AS valid_until
FROM (
    SELECT DISTINCT ON (cst_id, cst_create_date) *
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
        cst_gndr NULLS FIRST
)
