SELECT
    sls_ord_num, sls_prd_key, sls_order_dt, sls_price, median_price,
    if(sls_price > median_price, 'high', 'low') AS direction
FROM silver_sales
JOIN (
    SELECT sls_prd_key, list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS median_price
    FROM silver_sales
    WHERE sls_price > 0
    GROUP BY sls_prd_key
    HAVING count(*) >= 10
) USING (sls_prd_key)
WHERE sls_price > 0 AND (sls_price > 3 * median_price OR 3 * sls_price < median_price)
