WITH current AS (
    SELECT DISTINCT email AS current_email FROM customer_feed WHERE load_id = (SELECT max(load_id) FROM customer_feed)
)
SELECT load_id, load_id = (SELECT max(load_id) FROM customer_feed) AS is_current,
       count(DISTINCT email) + count(*) FILTER (email IS NULL) AS snapshot_rows,
       if(load_id = (SELECT max(load_id) FROM customer_feed), snapshot_rows, 0) AS rows_left,
       count(DISTINCT email) FILTER (current_email IS NULL) AS emails_gone
FROM customer_feed LEFT JOIN current ON email = current_email
GROUP BY load_id
