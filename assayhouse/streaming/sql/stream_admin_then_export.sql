SELECT DISTINCT a.request_id AS admin_request_id, e.request_id AS export_request_id, user_id, dataset,
       a.ts AS admin_at, e.ts AS export_at, e.row_count
FROM audit_log a JOIN audit_log e USING (user_id, dataset)
WHERE a.action = 'admin' AND a.outcome = 'allowed' AND e.action = 'export' AND e.outcome = 'allowed'
  AND e.ts BETWEEN a.ts AND a.ts + INTERVAL 1 HOUR
