WITH RECURSIVE memberships AS (
    SELECT m.principal_id AS member, r.principal_id AS role_id
    FROM (SELECT principal_id, unnest(member_of) AS login FROM iam_principals) m JOIN iam_principals r USING (login)
    WHERE r.kind = 'role'
), entitled (principal_id, beneficiary) AS (
    SELECT principal_id, principal_id FROM access_grants
    UNION
    SELECT principal_id, member FROM entitled JOIN memberships ON role_id = beneficiary
)
SELECT grant_id, principal_id, g.dataset, count(DISTINCT beneficiary) AS beneficiaries, max(ts) AS last_used_at
FROM access_grants g
JOIN entitled USING (principal_id)
LEFT JOIN audit_log a
    ON a.dataset = g.dataset AND user_id = beneficiary AND outcome = 'allowed' AND ts <= TIMESTAMP '2025-04-01'
WHERE granted_at < TIMESTAMP '2025-01-01' AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')
GROUP BY grant_id, principal_id, g.dataset
HAVING last_used_at IS NULL OR last_used_at < TIMESTAMP '2025-01-01'
