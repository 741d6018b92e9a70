WITH RECURSIVE memberships AS (
    SELECT m.principal_id AS member, r.principal_id AS role_id
    FROM (SELECT principal_id, unnest(member_of) AS login FROM iam_principals) m JOIN iam_principals r USING (login)
    WHERE r.kind = 'role'
), identities (holder, grantee) AS (
    SELECT principal_id, principal_id FROM iam_principals WHERE kind <> 'role'
    UNION
    SELECT holder, role_id FROM identities JOIN memberships ON member = grantee
), live AS (
    SELECT * REPLACE (coalesce(privileged, false) AS privileged)
    FROM access_grants
    WHERE granted_at <= TIMESTAMP '2025-04-01' AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')
)
SELECT own.grant_id, own.principal_id, own.dataset, other.grant_id AS covered_by, grantee <> holder AS by_role
FROM live own
JOIN identities ON holder = own.principal_id
JOIN live other ON other.principal_id = grantee AND other.dataset = own.dataset AND other.privileged >= own.privileged
WHERE other.exception_start IS NULL AND other.exception_end IS NULL
QUALIFY row_number() OVER (PARTITION BY own.grant_id ORDER BY other.privileged DESC, by_role DESC, covered_by) = 1
    AND covered_by <> own.grant_id
