WITH leavers AS (
    SELECT principal_id, login, disabled_at,
           (SELECT count(*) FROM access_grants g
            WHERE g.principal_id = p.principal_id AND granted_at <= TIMESTAMP '2025-04-01'
              AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')) AS live_grants,
           coalesce(len(list_distinct(member_of)), 0)::INT AS roles_held,
           count(DISTINCT request_id) AS later_requests, max(ts) AS last_request_at
    FROM iam_principals p LEFT JOIN audit_log ON user_id = principal_id AND outcome = 'allowed' AND ts > disabled_at
    WHERE kind <> 'role' AND disabled_at <= TIMESTAMP '2025-04-01'
    GROUP BY principal_id, login, disabled_at, member_of
)
SELECT * FROM leavers WHERE live_grants + roles_held + later_requests > 0
