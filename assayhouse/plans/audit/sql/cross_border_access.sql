SELECT dataset, p.region AS to_region, c.region AS from_region, count(*) AS requests, count(DISTINCT user_id) AS users,
       coalesce(sum(row_count), 0)::BIGINT AS rows_moved,
       coalesce(transfer_mechanism IN ('scc', 'adequacy', 'consent'), false) AS covered
FROM (SELECT DISTINCT * FROM audit_log)
JOIN dataset_catalog c USING (dataset)
JOIN iam_principals p ON principal_id = user_id
WHERE action IN ('read', 'export') AND outcome = 'allowed' AND classification = 'pii' AND p.region <> c.region
GROUP BY dataset, p.region, c.region, transfer_mechanism
