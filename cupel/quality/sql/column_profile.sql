WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_cust_info) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_prd_info) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_sales_details) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_loc_a101) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_px_cat_g1v2) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared(table_name, column_name, column_type) AS (
    SELECT 'crm_cust_info', column_name, column_type FROM (DESCRIBE crm_cust_info)
    UNION ALL SELECT 'crm_prd_info', column_name, column_type FROM (DESCRIBE crm_prd_info)
    UNION ALL SELECT 'crm_sales_details', column_name, column_type FROM (DESCRIBE crm_sales_details)
    UNION ALL SELECT 'erp_cust_az12', column_name, column_type FROM (DESCRIBE erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', column_name, column_type FROM (DESCRIBE erp_loc_a101)
    UNION ALL SELECT 'erp_px_cat_g1v2', column_name, column_type FROM (DESCRIBE erp_px_cat_g1v2)
),
counted AS (
    SELECT
        *,
        count(cell) OVER (PARTITION BY table_name, column_name, cell) AS equals,
        column_type = 'VARCHAR' AS is_text
    FROM declared
    LEFT JOIN (SELECT *, 1 AS one FROM cells) USING (table_name, column_name)
)
SELECT
    table_name, column_name,
    count(one) AS row_count,
    count(one) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    max(equals) AS top_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') <> cell), NULL) AS padded_count,
    if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM counted
GROUP BY table_name, column_name, is_text
