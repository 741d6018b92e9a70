-- A breadth-first search per source, which carries its frontier and the datasets it has seen.
WITH RECURSIVE sources AS (
    SELECT dataset
    FROM dataset_runs JOIN dataset_catalog USING (dataset)
    WHERE status = 'succeeded' AND rows_written > 0 AND finished_at IS NOT NULL AND rows_failed IS NOT NULL
    GROUP BY dataset
    HAVING last(200 * rows_failed > rows_written ORDER BY finished_at, run_id)
), links AS (
    SELECT DISTINCT unnest(upstream) AS parent, dataset FROM dataset_catalog
), walk (source, hops, frontier, seen) AS (
    SELECT dataset, 0, [dataset], [dataset] FROM sources
    UNION ALL
    SELECT source, hops + 1, list(DISTINCT dataset), seen || list(DISTINCT dataset)
    FROM (SELECT source, hops, seen, unnest(frontier) AS parent FROM walk) JOIN links USING (parent)
    WHERE NOT list_contains(seen, dataset)
    GROUP BY source, hops, seen
)
SELECT dataset, owner_id, count(*) AS failed_sources, min(hops) AS hops,
       first(source ORDER BY hops, source) AS nearest_source
FROM (SELECT source, hops, unnest(frontier) AS dataset FROM walk WHERE hops > 0) JOIN dataset_catalog USING (dataset)
GROUP BY dataset, owner_id
