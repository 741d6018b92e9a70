SELECT record_id, email, coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false) AS is_valid
FROM customer_feed
