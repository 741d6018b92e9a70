SELECT load_id, lower(email) AS email_key, count(*) AS copies, count(*) - 1 AS surplus,
       count(DISTINCT email) AS spellings, count(DISTINCT name) AS names, min(record_id) AS first_record_id
FROM customer_feed
WHERE email IS NOT NULL
GROUP BY load_id, lower(email)
HAVING count(*) > 1
