WITH visible AS (
    SELECT run_id AS failed_run_id, dataset AS upstream, finished_at, 200 * rows_failed > rows_written AS failed
    FROM dataset_runs
    WHERE status = 'succeeded' AND rows_written > 0 AND finished_at IS NOT NULL AND rows_failed IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY dataset, finished_at)
), builds AS (
    SELECT dataset, upstream, started_at, rows_written
    FROM dataset_runs JOIN (SELECT DISTINCT dataset, unnest(upstream) AS upstream FROM dataset_catalog) USING (dataset)
    WHERE status = 'succeeded' AND dataset <> upstream
)
SELECT failed_run_id, builds.upstream, dataset, count(*) AS runs,
       sum(coalesce(rows_written, 0))::BIGINT AS rows_written, min(started_at) AS first_started_at
FROM builds ASOF JOIN visible ON builds.upstream = visible.upstream AND started_at >= finished_at
GROUP BY failed_run_id, builds.upstream, dataset
HAVING bool_and(failed)
