SELECT DISTINCT request_id, ts, user_id, role, dataset, action, outcome, source_ip
FROM audit_log
WHERE ts >= TIMESTAMP '2024-10-01' AND ts < TIMESTAMP '2025-04-01'
  AND dataset = 'silver.customers_clean' AND action IN ('read', 'export')
