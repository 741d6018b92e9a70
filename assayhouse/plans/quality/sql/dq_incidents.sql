WITH checked AS (
    SELECT dataset, run_id, finished_at, 200 * rows_failed > rows_written AS failed,
           count(*) FILTER (NOT failed) OVER (PARTITION BY dataset ORDER BY finished_at, run_id) AS passes
    FROM dataset_runs
    WHERE status = 'succeeded' AND rows_written > 0 AND rows_failed IS NOT NULL
      AND finished_at <= TIMESTAMP '2025-04-01'
), streaks AS (
    SELECT dataset, passes, first(run_id ORDER BY finished_at, run_id) AS first_run_id,
           min(finished_at) AS opened_at, count(*) AS failing_runs
    FROM checked
    WHERE failed
    GROUP BY dataset, passes
)
SELECT first_run_id, s.dataset, opened_at, c.finished_at AS resolved_at, failing_runs,
       coalesce(c.finished_at, TIMESTAMP '2025-04-01') > opened_at + INTERVAL 72 HOUR AS breached
FROM streaks s LEFT JOIN checked c ON c.dataset = s.dataset AND c.passes = s.passes + 1 AND NOT c.failed
