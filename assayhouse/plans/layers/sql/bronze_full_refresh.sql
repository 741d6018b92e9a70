WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY load_id, record_id) AS id,
           max(received_at) OVER (PARTITION BY load_id) AS ingestion_timestamp
    FROM customer_feed
)
SELECT id, name, email, ingestion_timestamp
FROM numbered
WHERE load_id = (SELECT max(load_id) FROM customer_feed)
QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY id) = 1
