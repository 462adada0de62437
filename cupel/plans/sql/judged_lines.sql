-- Field kinds: b 64-bit integer, i 32-bit integer, d date, t timestamp, s text of 50, x text of 10.
WITH layouts(feed, kinds) AS (
    VALUES ('crm_cust_info', 'bsssssd'), ('crm_prd_info', 'bssistt'), ('crm_sales_details', 'ssbiiiiii'),
        ('erp_cust_az12', 'sds'), ('erp_loc_a101', 'ss'), ('erp_px_cat_g1v2', 'sssx')
),
cells AS (
    SELECT
        *,
        string_split(line_text, ',') AS fields,
        unnest(fields) AS field,
        kinds[generate_subscripts(fields, 1)] AS kind
    FROM feed_lines
    JOIN layouts USING (feed)
)
SELECT
    file_path, line_no, delivery_date, feed, line_text,
    CASE
        WHEN line_no = 1 OR line_text = '' THEN 'skipped'
        WHEN bool_or(len(fields) <> len(kinds)) THEN 'field_count'
        WHEN bool_or(
            kind IN ('b', 'i') AND field <> '' AND (
                NOT regexp_full_match(field, '[+-]?[0-9]+')
                OR if(kind = 'b', TRY_CAST(field AS BIGINT), TRY_CAST(field AS INT)) IS NULL
            )
        ) THEN 'bad_integer'
        WHEN bool_or(
            kind IN ('d', 't') AND field <> '' AND NOT coalesce(
                regexp_matches(field, '^[0-9]{4}-') AND field NOT LIKE '0000%' AND (
                    strftime(TRY_CAST(field AS DATE), '%Y-%m-%d') = field
                    OR kind = 't' AND strftime(TRY_CAST(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field
                ),
                false
            )
        ) THEN 'bad_date'
        WHEN bool_or(kind = 's' AND length(field) > 50 OR kind = 'x' AND length(field) > 10) THEN 'too_long'
        ELSE 'accepted'
    END AS verdict
FROM cells
GROUP BY file_path, line_no, delivery_date, feed, line_text
