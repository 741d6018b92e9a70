WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, request_id) + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM audit_log WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, request_id) AS pauses FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (outcome = 'denied') AS denied, count(DISTINCT dataset) AS datasets,
       count(DISTINCT source_ip) AS addresses,
       coalesce(sum(row_count) FILTER (action = 'export' AND outcome = 'allowed'), 0)::BIGINT AS rows_exported
FROM numbered
GROUP BY user_id, pauses
