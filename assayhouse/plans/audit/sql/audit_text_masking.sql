WITH pieces AS (
    SELECT request_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT request_id, string_split(query_text, '''') AS parts FROM audit_log)
)
SELECT request_id,
       string_agg(CASE WHEN place % 2 = 0 AND contains(piece, '@') THEN '<email>' ELSE piece END, '''' ORDER BY place)
           AS masked_text,
       (count(*) FILTER (place % 2 = 0 AND contains(piece, '@')))::INT AS masked_literals
FROM pieces
GROUP BY request_id
