WITH subjects AS (
    SELECT CASE WHEN regexp_matches(birth_date, '^\d{4}-') THEN left(birth_date, 4)::INT // 10 * 10 END AS birth_decade,
           upper(country) AS country, left(postal_code, 2) AS postal_area, consent
    FROM customer_feed
    WHERE trim(email, ' ') <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(trim(email, ' ')))
)
SELECT *, count(*) OVER (PARTITION BY birth_decade, country, postal_area) AS group_size
FROM subjects
QUALIFY group_size >= 5
