WITH latest AS (
    SELECT dataset, max(finished_at) AS last_loaded_at
    FROM dataset_runs
    WHERE status = 'succeeded' AND finished_at <= TIMESTAMP '2025-04-01'
    GROUP BY dataset
)
SELECT dataset, layer, last_loaded_at,
       (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(last_loaded_at)) // 1000000 AS age_seconds,
       (CASE layer WHEN 'bronze' THEN 900 WHEN 'silver' THEN 3600 WHEN 'gold' THEN 86400 END)::BIGINT AS limit_seconds,
       CASE WHEN last_loaded_at IS NULL THEN 'never_loaded' WHEN limit_seconds IS NULL THEN 'no_limit'
            WHEN age_seconds < limit_seconds THEN 'fresh' ELSE 'stale' END AS state
FROM dataset_catalog LEFT JOIN latest USING (dataset)
