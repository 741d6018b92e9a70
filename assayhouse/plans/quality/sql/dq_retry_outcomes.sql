WITH ended AS (
    SELECT dataset, run_id, started_at, status,
           count(*) FILTER (status = 'succeeded') OVER (PARTITION BY dataset ORDER BY started_at, run_id) AS successes
    FROM dataset_runs
), streaks AS (
    SELECT dataset, successes, first(run_id ORDER BY started_at, run_id) AS first_run_id,
           min(started_at) AS first_started_at, count(*) AS attempts
    FROM ended
    WHERE status = 'failed'
    GROUP BY dataset, successes
)
SELECT first_run_id, s.dataset, first_started_at, attempts, e.run_id AS retry_run_id,
       (epoch_us(e.started_at) - epoch_us(first_started_at)) // 1000000 AS delay_seconds,
       e.run_id IS NULL AS needs_incident
FROM streaks s LEFT JOIN ended e ON e.dataset = s.dataset AND e.successes = s.successes + 1 AND e.status = 'succeeded'
