SELECT record_id, name, email, TIMESTAMP '2025-04-01' AS ingestion_timestamp
FROM customer_feed
