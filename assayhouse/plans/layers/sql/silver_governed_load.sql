WITH judged AS (
    SELECT *, coalesce(name <> '' AND regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false) AS good FROM customer_feed
), suppressed AS (
    SELECT lower(trim(email, ' ')) AS subject FROM subject_requests WHERE kind = 'erase' AND trim(email, ' ') <> ''
), fresh AS (
    SELECT * FROM judged
    WHERE good
      AND load_id IN (SELECT load_id FROM judged GROUP BY load_id
                      HAVING 1000 * count(*) FILTER (good) >= 995 * count(*))
      AND lower(trim(email, ' ')) NOT IN (SELECT subject FROM suppressed)
      AND lower(email) NOT IN (SELECT customer_email FROM customers_clean)
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY load_id, record_id) = 1
)
SELECT customer_key, customer_name, customer_email, NULL::BIGINT AS load_id
FROM customers_clean
WHERE lower(trim(customer_email, ' ')) NOT IN (SELECT subject FROM suppressed)
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM customers_clean) + row_number() OVER (ORDER BY load_id, record_id),
       lower(name), lower(email), load_id
FROM fresh
