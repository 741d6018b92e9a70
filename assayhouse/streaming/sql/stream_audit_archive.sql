SELECT DISTINCT request_id, ts::DATE AS log_date, ts, received_at, user_id, role, dataset, action, outcome, source_ip
FROM audit_log
