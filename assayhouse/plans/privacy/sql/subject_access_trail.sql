WITH pieces AS (
    SELECT *, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(query_text, '''') AS parts FROM audit_log)
)
SELECT DISTINCT case_id, request_id, ts, user_id, dataset, action, outcome
FROM subject_requests JOIN pieces ON lower(trim(piece, ' ')) = lower(trim(email, ' '))
WHERE kind = 'export' AND closed_at IS NULL AND trim(email, ' ') <> '' AND place % 2 = 0 AND place < len(parts)
