WITH checked AS (
    SELECT dataset, finished_at, 200 * rows_failed > rows_written AS failed,
           lag(failed, 1, false) OVER (PARTITION BY dataset ORDER BY finished_at, run_id) AS failed_before,
           bool_and(failed) OVER (PARTITION BY dataset ORDER BY finished_at DESC, run_id DESC) AS failing_ever_since
    FROM dataset_runs
    WHERE status = 'succeeded' AND rows_written > 0 AND rows_failed IS NOT NULL
      AND finished_at <= TIMESTAMP '2025-04-01'
), openings AS (
    SELECT * FROM checked WHERE failed AND NOT failed_before
), found AS (
    SELECT dataset, 'unresolved_incident' AS reason, 1::BIGINT AS violations, finished_at::DATE AS since
    FROM openings
    WHERE failing_ever_since AND finished_at < TIMESTAMP '2025-04-01' - INTERVAL 72 HOUR
    UNION ALL
    SELECT dataset, 'recurring_incidents', count(*), min(finished_at)::DATE
    FROM openings
    WHERE finished_at >= TIMESTAMP '2025-04-01' - INTERVAL 90 DAY
    GROUP BY dataset
    HAVING count(*) >= 3
    UNION ALL
    SELECT dataset, 'lapsed_exception', count(*), min(exception_end)
    FROM access_grants
    WHERE exception_end < DATE '2025-04-01' AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')
    GROUP BY dataset
)
SELECT dataset, reason, violations, since, owner_id
FROM found LEFT JOIN dataset_catalog USING (dataset)
