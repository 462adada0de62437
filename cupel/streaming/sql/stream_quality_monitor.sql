SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) AS line_count,
    count(*) FILTER ('3.3' IN failed) AS missing_keys,
    count(*) FILTER ('3.4' IN failed) AS bad_date_range,
    count(*) FILTER ('3.5' IN failed) AS bad_date_order,
    count(*) FILTER ('3.6' IN failed) AS bad_amount,
    count(*) FILTER ('3.7' IN failed) AS bad_quantity,
    count(*) FILTER ('3.8' IN failed) AS bad_price,
    count(*) FILTER (list_max(failed) >= '3.3') AS failing_lines
FROM checked_sales
GROUP BY ALL
