WITH snapshots AS (
    SELECT load_id, email, name FROM customer_feed WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_id, email ORDER BY record_id) = 1
), steps AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS earlier
    FROM (SELECT DISTINCT load_id FROM customer_feed)
    QUALIFY earlier IS NOT NULL
), before_load AS (
    SELECT steps.load_id, email, name AS old_name, true AS was_there FROM steps JOIN snapshots s ON s.load_id = earlier
), after_load AS (
    SELECT load_id, email, name AS new_name, true AS is_there FROM steps JOIN snapshots USING (load_id)
)
SELECT load_id, email,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       old_name, new_name
FROM before_load FULL JOIN after_load USING (load_id, email)
WHERE was_there IS NULL OR is_there IS NULL OR old_name IS DISTINCT FROM new_name
