SELECT layer, test[1] AS check_id, cst_id, cst_key, test[2] AS checked_value
FROM (
    SELECT *, unnest([
        ('1.2', NULL, cst_id IS NULL),
        ('1.3', cst_firstname, cst_firstname <> trim(cst_firstname, ' ')),
        ('1.4', cst_lastname, cst_lastname <> trim(cst_lastname, ' ')),
        (
            '1.6', cst_marital_status,
            coalesce(lower(rtrim(cst_marital_status, ' ')), '') NOT IN ('married', 'single', 'n/a')
        ),
        ('1.8', cst_gndr, coalesce(lower(rtrim(cst_gndr, ' ')), '') NOT IN ('male', 'female', 'n/a'))
    ]) AS test
    FROM customer_layers
)
WHERE test[3]
