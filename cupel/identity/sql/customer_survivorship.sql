WITH counted AS (
    SELECT
        *,
        count(nullif(country, 'n/a')) OVER (PARTITION BY customer_id, country) AS country_rows,
        count(nullif(gender, 'n/a')) OVER (PARTITION BY customer_id, gender) AS gender_rows,
        count(birthdate) OVER (PARTITION BY customer_id, birthdate) AS birthdate_rows
    FROM dim_customers
)
SELECT
    customer_id, customer_number, first_name, last_name,
    first(country ORDER BY country_rows DESC, country NULLS LAST) AS country,
    marital_status,
    first(gender ORDER BY gender_rows DESC, gender) AS gender,
    first(birthdate ORDER BY birthdate_rows DESC, birthdate) AS birthdate,
    create_date,
    count(*) AS source_rows
FROM counted
GROUP BY ALL
