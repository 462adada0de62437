SELECT * FROM crm_cust_info WHERE '' IN (coalesce(trim(cst_firstname, ' '), ''), coalesce(trim(cst_lastname, ' '), ''))
