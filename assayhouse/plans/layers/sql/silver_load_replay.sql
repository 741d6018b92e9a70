WITH bronze AS (
    SELECT *, row_number() OVER (ORDER BY load_id, record_id) AS id,
           max(received_at) OVER (PARTITION BY load_id) AS loaded_at
    FROM customer_feed
    QUALIFY email IS NULL OR row_number() OVER (PARTITION BY load_id, email ORDER BY record_id) = 1
), fresh AS (
    SELECT * FROM bronze
    WHERE load_id NOT IN (SELECT load_id FROM bronze WHERE name IS NULL OR email IS NULL)
      AND lower(email) NOT IN (SELECT customer_email FROM customers_clean)
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY load_id, record_id) = 1
)
SELECT * FROM customers_clean
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM customers_clean) + row_number() OVER (ORDER BY id),
       id, lower(name), lower(email), loaded_at
FROM fresh
