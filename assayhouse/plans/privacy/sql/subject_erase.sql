WITH stored AS (
    SELECT 'customer_feed' AS source_table, record_id AS row_key, name, email FROM customer_feed
    UNION ALL SELECT 'customers_raw', id, name, email FROM customers_raw
    UNION ALL SELECT 'customers_clean', customer_key, customer_name, customer_email FROM customers_clean
), erased AS (
    SELECT lower(trim(email, ' ')) AS subject
    FROM subject_requests
    WHERE kind = 'erase' AND closed_at IS NULL AND trim(email, ' ') <> ''
)
SELECT * FROM stored ANTI JOIN erased ON subject = lower(trim(email, ' '))
