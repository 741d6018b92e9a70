WITH fresh AS (
    SELECT record_id, lower(name) AS name, lower(email) AS lowered
    FROM customer_feed
    WHERE name IS NOT NULL AND email IS NOT NULL AND lower(email) NOT IN (SELECT customer_email FROM customers_clean)
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY record_id) = 1
)
SELECT * FROM customers_clean
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM customers_clean) + row_number() OVER (ORDER BY record_id),
       record_id, name, lowered, TIMESTAMP '2025-04-01'
FROM fresh
