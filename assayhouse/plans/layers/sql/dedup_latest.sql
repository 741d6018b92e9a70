SELECT id, name, email, ingestion_timestamp
FROM customers_raw
QUALIFY row_number() OVER (PARTITION BY email ORDER BY ingestion_timestamp DESC NULLS FIRST, id) = 1
