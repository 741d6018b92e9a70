-- A breadth-first search per account, which carries its frontier and the principals it has seen.
WITH RECURSIVE memberships AS (
    SELECT m.principal_id AS member, r.principal_id AS role_id
    FROM (SELECT principal_id, unnest(member_of) AS login FROM iam_principals) m JOIN iam_principals r USING (login)
    WHERE r.kind = 'role'
), walk (account, hops, frontier, seen) AS (
    SELECT principal_id, 0, [principal_id], [principal_id]
    FROM iam_principals
    WHERE kind <> 'role' AND (disabled_at IS NULL OR disabled_at > TIMESTAMP '2025-04-01')
    UNION ALL
    SELECT account, hops + 1, list(DISTINCT role_id), seen || list(DISTINCT role_id)
    FROM (SELECT account, hops, seen, unnest(frontier) AS member FROM walk) JOIN memberships USING (member)
    WHERE NOT list_contains(seen, role_id)
    GROUP BY account, hops, seen
)
SELECT account AS principal_id, dataset, count(DISTINCT grant_id) AS grants,
       coalesce(bool_or(privileged), false) AS privileged, min(hops) AS hops
FROM (SELECT account, hops, unnest(frontier) AS grantee FROM walk) JOIN access_grants g ON g.principal_id = grantee
WHERE granted_at <= TIMESTAMP '2025-04-01' AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')
GROUP BY account, dataset
