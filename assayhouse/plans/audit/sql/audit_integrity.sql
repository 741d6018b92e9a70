SELECT line_id, CASE WHEN source IS NULL THEN 'missing' WHEN digest IS NULL THEN 'added' ELSE 'changed' END AS finding,
       source, sealed_at
FROM log_lines FULL JOIN log_manifest USING (line_id)
WHERE NOT coalesce(sha256(line) = digest, false)
