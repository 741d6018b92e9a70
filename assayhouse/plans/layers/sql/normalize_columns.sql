SELECT id AS customer_id, lower(name) AS customer_name, lower(email) AS customer_email,
       TIMESTAMP '2025-04-01' AS created_at
FROM customers_raw
