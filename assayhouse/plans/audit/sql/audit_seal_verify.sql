WITH RECURSIVE starts AS (
    SELECT DISTINCT first_line_id AS start FROM log_seals
), placed AS (
    SELECT *, coalesce(start, (SELECT min(start) FROM starts)) AS first_line_id
    FROM log_lines ASOF LEFT JOIN starts ON line_id >= start
), minutes AS (
    SELECT first_line_id, date_trunc('minute', received_at) AS minute, count(*) AS lines,
           sha256(string_agg(sha256(line_id::VARCHAR || coalesce(':' || line, '')), '' ORDER BY line_id)) AS digest
    FROM placed
    WHERE first_line_id IS NOT NULL
    GROUP BY first_line_id, minute
), days AS (
    SELECT first_line_id, minute::DATE AS log_date, sum(lines)::BIGINT AS line_count,
           sha256(string_agg(digest, '' ORDER BY minute)) AS day_digest,
           row_number() OVER (PARTITION BY first_line_id ORDER BY log_date) AS place
    FROM minutes
    GROUP BY first_line_id, log_date
), links (first_line_id, place, chain_digest) AS (
    SELECT start, 0::BIGINT, '' FROM starts
    UNION ALL
    SELECT days.first_line_id, days.place, sha256(chain_digest || day_digest)
    FROM links JOIN days ON days.first_line_id = links.first_line_id AND days.place = links.place + 1
), compared AS (
    SELECT first_line_id, log_date, coalesce(found.line_count, 0) AS line_count, found.day_digest, found.chain_digest,
           CASE
               WHEN seal.seal_id IS NULL THEN 'unsealed'
               WHEN found.line_count IS NULL THEN 'missing'
               WHEN found.line_count <> seal.line_count OR found.day_digest <> seal.day_digest THEN 'changed'
               WHEN found.chain_digest <> seal.chain_digest THEN 'chain_broken'
               ELSE 'intact'
           END AS state
    FROM (FROM days JOIN links USING (first_line_id, place)) found
    FULL JOIN (
        FROM log_seals QUALIFY row_number() OVER (PARTITION BY first_line_id, log_date ORDER BY seal_id) = 1
    ) seal USING (first_line_id, log_date)
)
SELECT *, log_date IS NOT DISTINCT FROM min(log_date) FILTER (state <> 'intact') OVER (PARTITION BY first_line_id)
    AS first_break
FROM compared
