WITH winners AS (
    SELECT record_id, lower(name) AS new_name, lower(email) AS lowered
    FROM customer_feed
    WHERE name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT customer_key, coalesce(new_name, c.customer_name) AS customer_name, customer_email, created_at,
       CASE WHEN new_name <> c.customer_name THEN 'updated' ELSE 'unchanged' END AS change
FROM customers_clean c LEFT JOIN winners ON lowered = customer_email
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM customers_clean) + row_number() OVER (ORDER BY record_id),
       new_name, lowered, TIMESTAMP '2025-04-01', 'inserted'
FROM winners
WHERE lowered NOT IN (SELECT customer_email FROM customers_clean)
