WITH RECURSIVE links AS (
    SELECT DISTINCT origin, node FROM (SELECT unnest(upstream) AS origin, dataset AS node FROM dataset_catalog)
    WHERE origin IN (SELECT dataset FROM dataset_catalog)
), reach (origin, node) AS (
    SELECT dataset, dataset FROM dataset_catalog
    UNION
    SELECT reach.origin, links.node FROM reach JOIN links ON reach.node = links.origin
), units AS (
    SELECT there.origin AS dataset, min(there.node) AS unit, count(*) AS unit_size
    FROM reach there JOIN reach back ON there.origin = back.node AND there.node = back.origin
    GROUP BY there.origin
), unit_links AS (
    SELECT DISTINCT a.unit AS origin, b.unit AS node
    FROM links JOIN units a ON a.dataset = links.origin JOIN units b ON b.dataset = links.node
    WHERE a.unit <> b.unit
), waves (unit, wave) AS (
    SELECT unit, 0 FROM units
    UNION
    SELECT node, wave + 1 FROM waves JOIN unit_links ON unit = origin
)
SELECT dataset, owner_id, unit, unit_size, max(wave) AS wave
FROM dataset_catalog JOIN units USING (dataset) JOIN waves USING (unit)
GROUP BY ALL
