SELECT date_trunc('hour', received_at) AS hour_start, source, column_name, count(*) AS records,
       count(*) - count(value) AS null_count, null_count / records AS null_rate
FROM (SELECT received_at, source, unnest(['name', 'email', 'phone']) AS column_name,
             unnest([name, email, phone]) AS value
      FROM customer_feed)
GROUP BY hour_start, source, column_name
HAVING 20 * null_count > records
