WITH newest AS (
    SELECT lower(email) AS lowered, lower(name) AS source_name
    FROM customer_feed
    WHERE load_id = (SELECT max(load_id) FROM customer_feed) AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY record_id) = 1
)
SELECT customer_key, customer_email, customer_name,
       CASE WHEN lowered IS NULL THEN 'gone' ELSE 'renamed' END AS state, source_name
FROM customers_clean LEFT JOIN newest ON lowered = customer_email
WHERE lowered IS NULL OR source_name <> customer_name
