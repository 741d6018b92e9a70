WITH bronze AS (
    SELECT * FROM customer_feed
    QUALIFY email IS NULL OR row_number() OVER (PARTITION BY load_id, email ORDER BY record_id) = 1
), customers AS (
    SELECT DISTINCT load_id, lower(email) AS lowered FROM bronze WHERE name IS NOT NULL AND email IS NOT NULL
), fresh AS (
    SELECT min(load_id) AS load_id FROM customers
    WHERE lowered NOT IN (SELECT customer_email FROM customers_clean)
    GROUP BY lowered
), counts AS (
    SELECT load_id, count(*) AS records,
           (SELECT count(*) FROM bronze b WHERE b.load_id = f.load_id) AS bronze_rows,
           (SELECT count(*) FROM bronze b WHERE b.load_id = f.load_id AND (name IS NULL OR email IS NULL)) AS null_rows,
           (SELECT count(*) FROM customers c WHERE c.load_id = f.load_id) AS offered,
           (SELECT count(*) FROM fresh n WHERE n.load_id = f.load_id) AS new_customers
    FROM customer_feed f
    GROUP BY load_id
)
SELECT load_id, records, bronze_rows, records - bronze_rows AS repeats, null_rows,
       bronze_rows - null_rows - offered AS case_variants, offered - new_customers AS known_customers, new_customers
FROM counts
