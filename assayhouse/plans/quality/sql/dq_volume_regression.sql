SELECT run_id, dataset, rows_written, quantile_disc(rows_written, 0.5) OVER recent AS baseline_rows,
       CASE WHEN 2 * rows_written < baseline_rows THEN 'drop'
            WHEN rows_written > 2 * baseline_rows THEN 'spike' END AS direction
FROM dataset_runs
WHERE status = 'succeeded' AND finished_at IS NOT NULL AND rows_written IS NOT NULL
WINDOW recent AS (PARTITION BY dataset ORDER BY finished_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 7 AND direction IS NOT NULL
