WITH people AS (
    SELECT * FROM customer_feed
    WHERE trim(email, ' ') <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(trim(email, ' ')))
), sizes AS (
    SELECT grouping(birth_date, country, postal_code) AS left_out, count(*) AS size
    FROM people
    GROUP BY CUBE (birth_date, country, postal_code)
), combinations (left_out, quasi_ids) AS (
    VALUES (0, 'birth_date+country+postal_code'), (1, 'birth_date+country'), (2, 'birth_date+postal_code'),
           (3, 'birth_date'), (4, 'country+postal_code'), (5, 'country'), (6, 'postal_code')
)
SELECT quasi_ids, coalesce(sum(size), 0)::BIGINT AS subjects, count(size) AS classes,
       count(*) FILTER (size = 1) AS unique_subjects,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS exposed_subjects
FROM combinations LEFT JOIN sizes USING (left_out)
GROUP BY quasi_ids
