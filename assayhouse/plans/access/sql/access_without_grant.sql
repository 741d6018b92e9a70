WITH RECURSIVE memberships AS (
    SELECT m.principal_id AS member, r.principal_id AS role_id
    FROM (SELECT principal_id, unnest(member_of) AS login FROM iam_principals) m JOIN iam_principals r USING (login)
    WHERE r.kind = 'role'
), identities (holder, grantee) AS (
    SELECT user_id, user_id FROM audit_log
    UNION
    SELECT holder, role_id FROM identities JOIN memberships ON member = grantee
)
SELECT user_id, dataset, count(DISTINCT request_id) AS requests, min(ts) AS first_at, max(ts) AS last_at
FROM audit_log a
WHERE outcome = 'allowed' AND user_id IS NOT NULL AND dataset IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM identities JOIN access_grants g ON g.principal_id = grantee
      WHERE holder = user_id AND g.dataset = a.dataset AND granted_at <= ts AND (revoked_at IS NULL OR revoked_at > ts)
  )
GROUP BY user_id, dataset
