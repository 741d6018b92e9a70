WITH deciding AS (
    SELECT dataset, run_id, 200 * rows_failed > rows_written AS failed
    FROM dataset_runs
    WHERE status = 'succeeded' AND rows_written > 0 AND finished_at IS NOT NULL AND rows_failed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY finished_at DESC, run_id DESC) = 1
), merged AS (
    SELECT dataset, run_id, failed, coalesce(list_contains(tags, 'DQ-failed'), false) AS was_tagged,
           CASE WHEN failed THEN list_append(tags, 'DQ-failed')
                WHEN NOT failed THEN [tag FOR tag IN tags IF tag <> 'DQ-failed']
                ELSE tags END AS new_tags
    FROM dataset_catalog LEFT JOIN deciding USING (dataset)
)
SELECT dataset, run_id AS deciding_run_id,
       coalesce(array_to_string(list_sort(list_distinct(new_tags)), ','), '') AS tag_list,
       CASE WHEN failed AND NOT was_tagged THEN 'tagged' WHEN NOT failed AND was_tagged THEN 'cleared'
            ELSE 'none' END AS change
FROM merged
