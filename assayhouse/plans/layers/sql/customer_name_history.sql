WITH loads AS (
    SELECT load_id, row_number() OVER (ORDER BY load_id) AS step FROM (SELECT DISTINCT load_id FROM customer_feed)
), seen AS (
    SELECT lower(email) AS customer_email, lower(name) AS customer_name, load_id, step
    FROM customer_feed JOIN loads USING (load_id)
    WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_id, lower(email) ORDER BY record_id) = 1
), stretches AS (
    SELECT customer_email, customer_name, min(load_id) AS from_load_id, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY customer_email, customer_name ORDER BY step) AS island
          FROM seen)
    GROUP BY customer_email, customer_name, island
)
SELECT customer_email, (row_number() OVER (PARTITION BY customer_email ORDER BY from_load_id))::INT AS version,
       customer_name, from_load_id, loads.load_id AS until_load_id
FROM stretches LEFT JOIN loads ON step = last_step + 1
