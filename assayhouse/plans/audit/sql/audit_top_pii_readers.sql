WITH reclassified AS (
    SELECT dataset, entry.changed_at, entry.old_value, listed
    FROM (SELECT dataset, unnest(changes) AS entry, generate_subscripts(changes, 1) AS listed FROM dataset_catalog)
    WHERE entry.field = 'classification'
), reads AS (
    SELECT a.*, CASE WHEN changed_at IS NULL THEN classification ELSE old_value END AS class
    FROM audit_log a
    JOIN dataset_catalog c ON c.dataset = a.dataset
    LEFT JOIN reclassified r ON r.dataset = a.dataset AND changed_at > ts
    WHERE action IN ('read', 'export') AND outcome = 'allowed' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, listed) = 1
), readers AS (
    SELECT date_trunc('month', ts)::DATE AS month, user_id, coalesce(sum(row_count), 0)::BIGINT AS rows_read,
           count(*) AS requests, count(DISTINCT dataset) AS datasets
    FROM reads
    WHERE class = 'pii'
    GROUP BY month, user_id
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY rows_read DESC, user_id))::INT AS place,
       user_id, rows_read, requests, datasets
FROM readers
QUALIFY place <= 10
