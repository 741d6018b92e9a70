WITH RECURSIVE steps (step, birth, postal, country) AS (
    VALUES (0, 7, 5, 2), (1, 4, 3, 2), (2, 4, 2, 2), (3, 3, 2, 2), (4, 3, 0, 2), (5, 3, 0, 0)
), subjects AS (
    SELECT * FROM customer_feed
    WHERE trim(email, ' ') <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(trim(email, ' ')))
), grouped (step, birth_prefix, postal_prefix, country_prefix, subjects) AS (
    SELECT -1, coalesce(birth_date, ''), coalesce(postal_code, ''), coalesce(upper(country), ''), 1::BIGINT
    FROM subjects
    UNION ALL
    SELECT s.step, left(birth_prefix, birth), left(postal_prefix, postal), left(country_prefix, country),
           sum(subjects)::BIGINT
    FROM grouped g JOIN steps s ON s.step = g.step + 1
    WHERE subjects < 5
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM grouped WHERE subjects >= 5
