WITH denials AS (
    SELECT DISTINCT request_id, user_id, ts, action, time_bucket(INTERVAL 5 MINUTE, ts) AS tick
    FROM audit_log
    WHERE outcome = 'denied' AND user_id IS NOT NULL
)
SELECT user_id, window_start, count(*) AS denials, count(*) FILTER (action = 'login') AS login_denials,
       max(ts) AS last_denied_at
FROM (SELECT *, unnest([tick, tick - INTERVAL 5 MINUTE]) AS window_start FROM denials)
GROUP BY user_id, window_start
HAVING count(*) >= 5
