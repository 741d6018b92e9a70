WITH visible AS (
    SELECT * FROM dataset_runs
    WHERE status = 'succeeded' AND rows_written > 0 AND finished_at IS NOT NULL AND rows_failed IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY dataset, finished_at)
), reads AS (
    SELECT DISTINCT request_id, ts, user_id, dataset
    FROM audit_log
    WHERE action IN ('read', 'export') AND outcome = 'allowed' AND user_id IS NOT NULL
)
SELECT run_id, user_id, reads.dataset, count(*) AS requests, min(ts) AS first_read_at, max(ts) AS last_read_at
FROM reads ASOF JOIN visible ON reads.dataset = visible.dataset AND ts >= finished_at
GROUP BY run_id, user_id, reads.dataset
HAVING bool_and(200 * rows_failed > rows_written)
