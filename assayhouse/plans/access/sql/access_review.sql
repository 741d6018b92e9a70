SELECT grant_id, principal_id, dataset, owner_id AS reviewer_id,
       coalesce(list_max([review.decided_at FOR review IN reviews]), granted_at)::DATE AS last_reviewed,
       (last_reviewed + to_months(CASE WHEN privileged THEN 3 ELSE 12 END))::DATE AS due_on,
       CASE WHEN due_on < DATE '2025-04-01' THEN 'overdue' WHEN due_on <= DATE '2025-04-08' THEN 'due'
            ELSE 'current' END AS state,
       (SELECT max(ts) FROM audit_log a
        WHERE a.dataset = g.dataset AND user_id = principal_id AND outcome = 'allowed'
          AND ts <= TIMESTAMP '2025-04-01') AS last_used_at
FROM access_grants g LEFT JOIN dataset_catalog USING (dataset)
WHERE granted_at <= TIMESTAMP '2025-04-01' AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')
