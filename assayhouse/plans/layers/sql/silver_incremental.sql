WITH candidates AS (
    SELECT * FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY ingestion_timestamp DESC NULLS FIRST, id) = 1
), fresh AS (
    SELECT * FROM candidates
    WHERE name IS NOT NULL AND email IS NOT NULL AND lower(email) NOT IN (SELECT customer_email FROM customers_clean)
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY id) = 1
)
SELECT * FROM customers_clean
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM customers_clean) + row_number() OVER (ORDER BY id),
       id, lower(name), lower(email), TIMESTAMP '2025-04-01'
FROM fresh
