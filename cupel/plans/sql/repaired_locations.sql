SELECT
    *,
    replace(cid, '-', '') AS new_cid,
    coalesce(
        MAP {'': 'n/a', 'US': 'United States', 'USA': 'United States', 'DE': 'Germany'}[
            upper(trim(coalesce(cntry, ''), ' '))
        ],
        trim(cntry, ' ')
    ) AS new_cntry
FROM erp_loc_a101
