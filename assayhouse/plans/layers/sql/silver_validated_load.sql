WITH checked AS (
    SELECT *, CASE WHEN name IS NULL OR email IS NULL THEN 'null_field'
                   WHEN NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]') THEN 'invalid_email' END AS fault
    FROM customers_raw
)
SELECT id, lower(email) AS customer_email,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN lower(email) IN (SELECT c.customer_email FROM customers_clean c) THEN 'known'
            ELSE 'inserted' END AS outcome
FROM checked
WINDOW newest_first AS (PARTITION BY fault, lower(email) ORDER BY ingestion_timestamp DESC NULLS FIRST, id)
