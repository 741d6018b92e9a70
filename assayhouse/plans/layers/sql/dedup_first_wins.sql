SELECT load_id, record_id, name, email
FROM customer_feed
QUALIFY email IS NULL OR row_number() OVER (PARTITION BY load_id, email ORDER BY record_id) = 1
