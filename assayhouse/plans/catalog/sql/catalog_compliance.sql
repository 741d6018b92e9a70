WITH active AS (
    SELECT * FROM iam_principals WHERE disabled_at IS NULL OR disabled_at > TIMESTAMP '2025-04-01'
)
SELECT dataset, 'no_owner' AS finding, owner_id FROM dataset_catalog ANTI JOIN active ON principal_id = owner_id
UNION
SELECT dataset, 'no_steward', owner_id FROM dataset_catalog
WHERE dataset NOT IN (
    SELECT dataset FROM (SELECT dataset, unnest(stewards) AS login FROM dataset_catalog) JOIN active USING (login)
)
UNION
SELECT dataset, 'unclassified', owner_id FROM dataset_catalog
WHERE coalesce(classification, '') NOT IN ('public', 'confidential', 'pii')
UNION
SELECT dataset, 'no_lawful_basis', owner_id FROM dataset_catalog
WHERE classification = 'pii' AND trim(coalesce(lawful_basis, ''), ' ') = ''
UNION
SELECT dataset, 'unreviewed_change', owner_id FROM (SELECT *, unnest(changes) AS entry FROM dataset_catalog)
WHERE entry.field IN ('owner', 'classification') AND entry.reviewed_at IS NULL
