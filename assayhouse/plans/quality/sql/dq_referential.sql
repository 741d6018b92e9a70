WITH children AS (
    SELECT 'customers_clean.customer_id' AS child_column, 'bronze' AS parent, customer_id::VARCHAR AS value
    FROM customers_clean
    UNION ALL SELECT 'access_grants.principal_id', 'principal', principal_id::VARCHAR FROM access_grants
    UNION ALL SELECT 'dataset_catalog.owner_id', 'principal', owner_id::VARCHAR FROM dataset_catalog
    UNION ALL SELECT 'audit_log.user_id', 'principal', user_id::VARCHAR FROM audit_log
    UNION ALL SELECT 'access_grants.dataset', 'dataset', dataset FROM access_grants
    UNION ALL SELECT 'dataset_runs.dataset', 'dataset', dataset FROM dataset_runs
    UNION ALL SELECT 'audit_log.dataset', 'dataset', dataset FROM audit_log
), parents AS (
    SELECT 'bronze' AS parent, id::VARCHAR AS value FROM customers_raw
    UNION ALL SELECT 'principal', principal_id::VARCHAR FROM iam_principals
    UNION ALL SELECT 'dataset', dataset FROM dataset_catalog
)
SELECT child_column, value AS orphan_value, count(*) AS child_rows
FROM children ANTI JOIN parents USING (parent, value)
WHERE value IS NOT NULL
GROUP BY child_column, value
