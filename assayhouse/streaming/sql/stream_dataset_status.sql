SELECT dataset, last(run_id ORDER BY finished_at, run_id) AS last_run_id, max(finished_at) AS last_finished_at,
       CASE WHEN last(failed ORDER BY finished_at, run_id) THEN 'DQ-failed' ELSE 'published' END AS status,
       max(finished_at) FILTER (NOT failed) AS last_good_at, count(*) AS checked_runs,
       count(*) FILTER (failed) AS failing_runs
FROM (SELECT dataset, run_id, finished_at, 200 * rows_failed > rows_written AS failed
      FROM dataset_runs
      WHERE status = 'succeeded' AND rows_written > 0 AND finished_at IS NOT NULL AND rows_failed IS NOT NULL)
GROUP BY dataset
