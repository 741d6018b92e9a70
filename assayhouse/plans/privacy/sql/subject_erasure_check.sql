WITH stored AS (
    SELECT 'customer_feed' AS source_table, email, received_at AS loaded_at FROM customer_feed
    UNION ALL SELECT 'customers_raw', email, ingestion_timestamp FROM customers_raw
    UNION ALL SELECT 'customers_clean', customer_email, created_at FROM customers_clean
)
SELECT case_id, source_table, count(*) FILTER (loaded_at IS NULL OR loaded_at <= closed_at) AS leftover_rows,
       count(*) FILTER (loaded_at > closed_at) AS returned_rows, max(loaded_at) AS latest_at
FROM subject_requests r JOIN stored s ON lower(trim(r.email, ' ')) = lower(trim(s.email, ' '))
WHERE kind = 'erase' AND closed_at IS NOT NULL AND trim(r.email, ' ') <> ''
GROUP BY case_id, source_table
