WITH people AS (
    SELECT DISTINCT cst_id, bdate, lower(cst_firstname) AS first_name, lower(cst_lastname) AS last_name
    FROM silver_customers
    JOIN silver_demographics ON cid = cst_key
    WHERE cst_firstname <> '' AND cst_lastname <> ''
),
compared AS (
    SELECT
        a.cst_id AS customer_id_a,
        b.cst_id AS customer_id_b,
        if(a.first_name = b.first_name, [a.last_name, b.last_name], [a.first_name, b.first_name]) AS names,
        -- DuckDB counts edits in bytes, so each character is first given a one-byte code.
        string_split(names[1] || names[2], '') AS alphabet,
        [
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(name, '')], '')
            FOR name IN names
        ] AS coded
    FROM people AS a
    JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
    WHERE a.first_name = b.first_name OR a.last_name = b.last_name
)
SELECT DISTINCT customer_id_a, customer_id_b, levenshtein(coded[1], coded[2])::INT AS name_distance
FROM compared
WHERE name_distance <= 2
