WITH uses AS (
    SELECT DISTINCT dataset, action, region, coalesce(department, '(unknown)') AS department
    FROM audit_log LEFT JOIN iam_principals ON principal_id = user_id
    WHERE outcome = 'allowed' AND action IN ('read', 'write', 'export')
), signs AS (
    SELECT dataset, owner_id, coalesce(replace(lawful_basis, ' ', ''), '') = '' AS no_lawful_basis,
           (SELECT count(DISTINCT u.region) FROM uses u
            WHERE u.dataset = c.dataset AND action <> 'write' AND u.region <> c.region
              AND coalesce(transfer_mechanism, '') NOT IN ('scc', 'adequacy', 'consent')) AS uncovered_regions,
           (SELECT count(DISTINCT department) FROM uses u
            WHERE u.dataset = c.dataset AND list_contains(consumers, department) IS NOT TRUE) AS unapproved_departments,
           (SELECT count(*) FROM dataset_catalog d
            WHERE d.classification IS DISTINCT FROM 'pii' AND c.dataset IN d.upstream) AS unmarked_derivatives
    FROM dataset_catalog c
    WHERE classification = 'pii'
)
SELECT *, no_lawful_basis::INT + sign(uncovered_regions) + sign(unapproved_departments) + sign(unmarked_derivatives) > 1
          AS needs_assessment
FROM signs
