WITH RECURSIVE memberships AS (
    SELECT DISTINCT m.principal_id AS user_id, m.kind, r.principal_id AS role_id, login AS role
    FROM (SELECT principal_id, kind, unnest(member_of) AS login FROM iam_principals) m
    JOIN iam_principals r USING (login)
    WHERE r.kind = 'role'
), held (user_id, role_id, role) AS (
    SELECT user_id, role_id, role FROM memberships
    UNION
    SELECT held.user_id, m.role_id, m.role FROM held JOIN memberships m ON m.user_id = held.role_id
), used AS (
    SELECT user_id, role, count(DISTINCT request_id) AS uses, max(ts) AS last_used_at
    FROM audit_log
    WHERE outcome = 'allowed' AND user_id IS NOT NULL AND role IS NOT NULL
    GROUP BY user_id, role
)
SELECT user_id, role, 'used_not_held' AS finding, uses, last_used_at FROM used ANTI JOIN held USING (user_id, role)
UNION ALL
SELECT user_id, role, 'held_not_used', 0, NULL FROM memberships ANTI JOIN used USING (user_id, role)
WHERE kind <> 'role'
