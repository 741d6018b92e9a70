WITH requests AS (
    SELECT DISTINCT a.*, coalesce(classification, '(none)') AS class
    FROM audit_log a LEFT JOIN dataset_catalog USING (dataset)
)
SELECT date_trunc('quarter', ts)::DATE AS quarter, level,
       CASE WHEN level > 0 THEN class ELSE '(all)' END AS classification,
       CASE WHEN level > 1 THEN action ELSE '(all)' END AS action,
       count(*) AS requests, count(*) FILTER (outcome = 'denied') AS denied, count(DISTINCT user_id) AS users,
       count(DISTINCT dataset) AS datasets, coalesce(sum(row_count), 0)::BIGINT AS total_rows
FROM (SELECT *, unnest([0, 1, 2]) AS level FROM requests)
GROUP BY 1, 2, 3, 4
