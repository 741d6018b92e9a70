WITH runs AS (
    SELECT *, lag(run_id) OVER (PARTITION BY dataset ORDER BY finished_at, run_id) AS earlier
    FROM dataset_runs
    WHERE status = 'succeeded' AND finished_at IS NOT NULL AND schema_fields IS NOT NULL
), fields AS (
    SELECT run_id, field.name, field.data_type
    FROM (SELECT run_id, unnest(schema_fields) AS field, generate_subscripts(schema_fields, 1) AS place FROM runs)
    WHERE field.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, field.name ORDER BY place) = 1
), on_one_side AS (
    SELECT r.run_id, dataset, finished_at, name, data_type
    FROM (SELECT *, unnest([run_id, earlier]) AS side FROM runs WHERE earlier IS NOT NULL) r
    JOIN fields f ON f.run_id = side
    GROUP BY ALL HAVING count(*) = 1
), migrations AS (
    SELECT run_id, dataset, finished_at, count(DISTINCT name) AS changed_columns FROM on_one_side GROUP BY ALL
)
SELECT m.*, request_id AS ddl_request_id, user_id AS ddl_user_id, ts AS ddl_at,
       coalesce(ts >= finished_at - INTERVAL 7 DAY, false) AS logged
FROM migrations m
LEFT JOIN (FROM audit_log WHERE action = 'ddl' AND outcome = 'allowed') a ON a.dataset = m.dataset AND ts <= finished_at
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, request_id DESC) = 1
