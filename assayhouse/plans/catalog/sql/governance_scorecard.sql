WITH runs AS (
    SELECT * FROM dataset_runs WHERE status = 'succeeded' AND finished_at <= TIMESTAMP '2025-04-01'
), limits (layer, allowed) AS (
    VALUES ('bronze', INTERVAL 15 MINUTE), ('silver', INTERVAL 1 HOUR), ('gold', INTERVAL 24 HOUR)
), judged AS (
    SELECT owner_id, classification,
           allowed IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM runs r WHERE r.dataset = c.dataset AND finished_at > TIMESTAMP '2025-04-01' - allowed
           ) AS stale,
           (SELECT last(200 * rows_failed > rows_written ORDER BY finished_at, run_id) FROM runs r
            WHERE r.dataset = c.dataset AND rows_written > 0 AND rows_failed IS NOT NULL) AS failed,
           (SELECT count(*) FROM access_grants g
            WHERE g.dataset = c.dataset AND exception_end < DATE '2025-04-01'
              AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-04-01')) AS lapsed
    FROM dataset_catalog c LEFT JOIN limits USING (layer)
    WHERE owner_id IS NOT NULL
)
SELECT owner_id, count(*) AS datasets, count(*) FILTER (classification = 'pii') AS pii_datasets,
       count(*) FILTER (stale) AS stale_datasets, count(*) FILTER (failed) AS failed_datasets,
       sum(lapsed)::BIGINT AS lapsed_exceptions
FROM judged
GROUP BY owner_id
