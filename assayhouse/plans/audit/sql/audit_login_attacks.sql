WITH logins AS (
    SELECT DISTINCT request_id, user_id, ts, source_ip, outcome FROM audit_log WHERE action = 'login'
)
SELECT s.request_id, s.user_id, s.ts, s.source_ip, count(*) AS failures, min(f.ts) AS first_failure_at
FROM logins s JOIN logins f ON f.user_id = s.user_id AND f.ts BETWEEN s.ts - INTERVAL 10 MINUTE AND s.ts
WHERE s.outcome = 'allowed' AND f.outcome = 'denied'
GROUP BY s.request_id, s.user_id, s.ts, s.source_ip
HAVING count(*) >= 5
