SELECT dataset, coalesce(p.department, '(unknown)') AS department, lawful_basis,
       coalesce(list_contains(consumers, coalesce(p.department, '(unknown)')), false) AS approved,
       count(DISTINCT request_id) AS requests, count(DISTINCT user_id) AS users, min(ts) AS first_at, max(ts) AS last_at
FROM audit_log
JOIN dataset_catalog USING (dataset)
LEFT JOIN iam_principals p ON principal_id = user_id
WHERE outcome = 'allowed' AND action IN ('read', 'write', 'export') AND classification IN ('pii', 'confidential')
GROUP BY 1, 2, 3, 4
