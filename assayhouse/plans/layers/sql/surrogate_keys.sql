SELECT load_id, record_id,
       (SELECT coalesce(max(id), 0) FROM customers_raw) + row_number() OVER (ORDER BY load_id, record_id) AS id
FROM customer_feed
