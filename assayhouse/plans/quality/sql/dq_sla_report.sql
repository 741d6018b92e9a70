SELECT dataset, date_trunc('month', finished_at)::DATE AS month, owner_id, count(*) AS runs,
       count(*) FILTER (200 * rows_failed > rows_written) AS failing_runs,
       sum(rows_written)::BIGINT AS total_rows, sum(rows_failed)::BIGINT AS failed_rows,
       (total_rows - failed_rows) / total_rows AS pass_rate, 200 * failed_rows <= total_rows AS sla_met
FROM dataset_runs JOIN dataset_catalog USING (dataset)
WHERE critical AND status = 'succeeded' AND rows_written > 0 AND finished_at IS NOT NULL AND rows_failed IS NOT NULL
GROUP BY dataset, month, owner_id
