WITH RECURSIVE contacts AS (
    SELECT DISTINCT lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_feed
    WHERE trim(email, ' ') <> ''
), pairs AS (
    SELECT * FROM contacts
    WHERE digits <> ''
    QUALIFY count(*) OVER (PARTITION BY email) <= 10 AND count(*) OVER (PARTITION BY digits) <= 10
), reach (email, other) AS (
    SELECT email, email FROM contacts
    UNION
    SELECT reach.email, b.email FROM reach JOIN pairs a ON a.email = other JOIN pairs b ON b.digits = a.digits
)
SELECT email, min(other) AS subject_email, count(*) AS subject_size
FROM reach
GROUP BY email
