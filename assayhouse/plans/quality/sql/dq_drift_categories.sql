WITH cells AS (
    SELECT load_id, unnest(['source', 'country', 'consent']) AS column_name, unnest([source, country, consent]) AS value
    FROM customer_feed
), shares AS (
    SELECT load_id, column_name, coalesce('=' || value, 'null') AS category,
           count(*) / sum(count(*)) OVER (PARTITION BY load_id, column_name) AS share
    FROM cells
    GROUP BY load_id, column_name, value
), steps AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS earlier
    FROM (SELECT DISTINCT load_id FROM customer_feed)
    QUALIFY earlier IS NOT NULL
), before_load AS (
    SELECT steps.load_id, column_name, category, share AS old_share FROM steps JOIN shares s ON s.load_id = earlier
), after_load AS (
    SELECT load_id, column_name, category, share AS new_share FROM steps JOIN shares USING (load_id)
)
SELECT load_id, column_name, count(*) - count(old_share) AS new_categories,
       count(*) - count(new_share) AS lost_categories,
       sum(abs(coalesce(new_share, 0) - coalesce(old_share, 0))) / 2 AS distance
FROM before_load FULL JOIN after_load USING (load_id, column_name, category)
GROUP BY load_id, column_name
