WITH batch AS (
    SELECT * FROM customer_feed
    QUALIFY email IS NULL OR row_number() OVER (PARTITION BY load_id, email ORDER BY record_id) = 1
)
SELECT load_id, count(*) AS batch_rows,
       count(*) - count(name) AS null_names,
       count(*) - count(email) AS null_emails,
       min(record_id) FILTER (name IS NULL OR email IS NULL) AS first_bad_record_id,
       null_names = 0 AND null_emails = 0 AS accepted
FROM batch
GROUP BY load_id
