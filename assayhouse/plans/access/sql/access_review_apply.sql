WITH rulings AS (
    SELECT grant_id, review.decision, review.decided_at
    FROM (SELECT grant_id, unnest(reviews) AS review FROM access_grants)
    WHERE review.decision IN ('revoke', 'reauthorize') AND review.decided_at <= TIMESTAMP '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY grant_id ORDER BY review.decided_at DESC, review.decision <> 'revoke') = 1
), judged AS (
    SELECT *, decision IS NOT DISTINCT FROM 'revoke'
              AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01') AS applied
    FROM access_grants LEFT JOIN rulings USING (grant_id)
)
SELECT grant_id, principal_id, dataset, CASE WHEN applied THEN TIMESTAMP '2025-04-01' ELSE revoked_at END AS revoked_at,
       decision, decided_at, applied
FROM judged
