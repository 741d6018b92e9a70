WITH cells AS (
    SELECT load_id,
           unnest(['name', 'email', 'phone', 'birth_date', 'country', 'postal_code', 'annual_spend', 'consent'])
               AS column_name,
           unnest([name, email, phone, birth_date, country, postal_code, annual_spend, consent]) AS value
    FROM customer_feed
), most_frequent AS (
    SELECT load_id, column_name, value AS top_value, count(*) AS frequency
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY load_id, column_name, value
    QUALIFY row_number() OVER (PARTITION BY load_id, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT load_id, column_name, count(value) AS value_count, count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count, min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length, avg(length(value)) AS mean_length,
       min(top_value) AS top_value, coalesce(min(frequency), 0) AS top_count
FROM cells LEFT JOIN most_frequent USING (load_id, column_name)
GROUP BY load_id, column_name
