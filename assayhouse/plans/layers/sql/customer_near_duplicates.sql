-- DuckDB's edit distance counts bytes, so the one edit is spelled out over characters.
WITH people AS (
    SELECT DISTINCT lower(trim(name, ' ')) AS name, lower(trim(email, ' ')) AS email
    FROM customer_feed
    WHERE trim(name, ' ') <> '' AND trim(email, ' ') <> ''
), places AS (
    SELECT x.email AS a, y.email AS b, x.name, unnest(range(1, length(x.email) + 2)) AS i
    FROM people x JOIN people y ON x.name = y.name AND x.email < y.email
)
SELECT a AS email_a, b AS email_b, min(name) AS shared_name
FROM places
WHERE left(a, i - 1) = left(b, i - 1)
  AND (substr(a, i + 1) = substr(b, i + 1) OR substr(a, i + 1) = substr(b, i) OR substr(a, i) = substr(b, i + 1))
GROUP BY a, b
