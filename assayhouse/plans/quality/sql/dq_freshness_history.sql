WITH arrivals AS (
    SELECT DISTINCT dataset, date_trunc('second', finished_at) AS arrived
    FROM dataset_runs
    WHERE status = 'succeeded' AND finished_at < TIMESTAMP '2025-04-01'
), waits AS (
    SELECT dataset, arrived,
           date_diff('second', arrived,
                     lead(arrived, 1, TIMESTAMP '2025-04-01') OVER (PARTITION BY dataset ORDER BY arrived)) AS wait,
           CASE layer WHEN 'bronze' THEN 900 WHEN 'silver' THEN 3600 ELSE 86400 END AS allowed
    FROM arrivals JOIN dataset_catalog USING (dataset)
    WHERE layer IN ('bronze', 'silver', 'gold')
)
SELECT dataset, date_diff('second', min(arrived), TIMESTAMP '2025-04-01') AS observed_seconds,
       count(*) FILTER (wait > allowed) AS breaches, sum(greatest(wait - allowed, 0))::BIGINT AS stale_seconds,
       max(wait) AS longest_wait_seconds, (observed_seconds - stale_seconds) / observed_seconds AS fresh_share
FROM waits
GROUP BY dataset
