WITH cells AS (
    SELECT load_id,
           unnest(['name', 'email', 'phone', 'birth_date', 'country', 'postal_code', 'annual_spend', 'consent',
                   'updated_at']) AS column_name,
           unnest([name, email, phone, birth_date, country, postal_code, annual_spend, consent,
                   updated_at::VARCHAR]) AS value
    FROM customer_feed
)
SELECT load_id, column_name, count(*) AS records, count(*) - count(value) AS null_count,
       null_count / records AS null_rate, 20 * null_count > records AS p1
FROM cells
GROUP BY load_id, column_name
