WITH records AS (
    SELECT lower(email) AS customer_email, load_id, received_at, [load_id, record_id] AS place,
           if(regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001',
              try_cast(birth_date AS DATE), NULL) AS birth_date,
           if(regexp_full_match(country, '[A-Za-z]{2}'), upper(country), NULL) AS country,
           if(regexp_full_match(annual_spend, '-?\d{1,10}(\.\d\d?)?'),
              try_cast(annual_spend AS DECIMAL(12, 2)), NULL) AS annual_spend,
           CASE lower(consent) WHEN 'true' THEN true WHEN 'false' THEN false END AS consent
    FROM customer_feed
)
SELECT customer_key, arg_max(birth_date, place) AS birth_date, arg_max(country, place) AS country,
       arg_max(annual_spend, place) AS annual_spend, arg_max(consent, place) AS consent,
       count(DISTINCT load_id) AS loads, max(received_at) AS last_seen_at,
       coalesce(max(load_id) = (SELECT max(load_id) FROM customer_feed), false) AS active
FROM customers_clean LEFT JOIN records USING (customer_email)
GROUP BY customer_key
