WITH RECURSIVE minutes AS (
    SELECT date_trunc('minute', received_at) AS minute, count(*) AS lines,
           sha256(string_agg(sha256(line_id::VARCHAR || coalesce(':' || line, '')), '' ORDER BY line_id)) AS digest
    FROM log_lines
    GROUP BY minute
), days AS (
    SELECT minute::DATE AS log_date, sum(lines)::BIGINT AS line_count,
           sha256(string_agg(digest, '' ORDER BY minute)) AS day_digest, row_number() OVER (ORDER BY log_date) AS place
    FROM minutes
    GROUP BY log_date
), links (place, chain_digest) AS (
    SELECT 0::BIGINT, ''
    UNION ALL
    SELECT days.place, sha256(chain_digest || day_digest) FROM links JOIN days ON days.place = links.place + 1
)
SELECT log_date, line_count, day_digest, chain_digest
FROM days JOIN links USING (place)
