-- A breadth-first search per source, which carries its frontier and the datasets it has seen.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(upstream) AS parent, dataset FROM dataset_catalog
), walk (source, hops, frontier, seen) AS (
    SELECT dataset, 0, [dataset], [dataset] FROM dataset_catalog WHERE classification = 'pii'
    UNION ALL
    SELECT source, hops + 1, list(DISTINCT dataset), seen || list(DISTINCT dataset)
    FROM (SELECT source, hops, seen, unnest(frontier) AS parent FROM walk) JOIN links USING (parent)
    WHERE NOT list_contains(seen, dataset)
    GROUP BY source, hops, seen
)
SELECT dataset, classification, count(*) AS pii_sources, min(hops) AS hops,
       first(source ORDER BY hops, source) AS nearest_source
FROM (SELECT source, hops, unnest(frontier) AS dataset FROM walk) JOIN dataset_catalog USING (dataset)
WHERE classification IS DISTINCT FROM 'pii'
GROUP BY dataset, classification
