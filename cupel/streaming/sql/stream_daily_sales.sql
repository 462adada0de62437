SELECT
    sls_order_dt AS order_date,
    count(*) AS line_count,
    count(DISTINCT sls_ord_num) AS order_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS total_sales
FROM silver_sales
GROUP BY ALL
