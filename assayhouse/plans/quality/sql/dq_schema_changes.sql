WITH runs AS (
    SELECT *, lag(run_id) OVER (PARTITION BY dataset ORDER BY finished_at, run_id) AS earlier
    FROM dataset_runs
    WHERE status = 'succeeded' AND finished_at IS NOT NULL AND schema_fields IS NOT NULL
), fields AS (
    SELECT run_id, field.name AS column_name, field.data_type
    FROM (SELECT run_id, unnest(schema_fields) AS field, generate_subscripts(schema_fields, 1) AS place FROM runs)
    WHERE field.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, field.name ORDER BY place) = 1
), before_run AS (
    SELECT r.run_id, dataset, column_name, data_type AS old_type, true AS was_there
    FROM runs r JOIN fields f ON f.run_id = r.earlier
), after_run AS (
    SELECT run_id, dataset, column_name, data_type AS new_type, true AS is_there
    FROM runs JOIN fields USING (run_id)
    WHERE earlier IS NOT NULL
)
SELECT run_id, column_name, dataset,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type
FROM before_run FULL JOIN after_run USING (run_id, dataset, column_name)
WHERE was_there IS NULL OR is_there IS NULL OR old_type IS DISTINCT FROM new_type
