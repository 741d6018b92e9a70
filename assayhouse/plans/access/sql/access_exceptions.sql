SELECT grant_id, (exception_end - exception_start)::INT AS length_days,
       coalesce(length_days BETWEEN 0 AND 90, false) AS time_bound,
       coalesce(list_has_all(exception_approvers, ['owner', 'compliance']), false) AS approved,
       coalesce(exception_end < DATE '2025-04-01', false)
           AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01') AS lapsed,
       (SELECT count(DISTINCT request_id) FROM audit_log a
        WHERE a.dataset = g.dataset AND user_id = principal_id AND outcome = 'allowed'
          AND ts::DATE > exception_end) AS uses_after_end
FROM access_grants g
WHERE exception_start IS NOT NULL OR exception_end IS NOT NULL
