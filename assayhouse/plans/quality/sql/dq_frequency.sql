WITH served AS (
    SELECT DISTINCT dataset, period_minutes::BIGINT * 60 AS seconds,
                    floor(epoch(finished_at) / seconds)::BIGINT AS period
    FROM dataset_runs JOIN dataset_catalog USING (dataset)
    WHERE status = 'succeeded' AND finished_at IS NOT NULL AND period_minutes > 0
), gaps AS (
    SELECT dataset, seconds, period + 1 AS first_missed,
           least(lead(period) OVER (PARTITION BY dataset ORDER BY period),
                 epoch(TIMESTAMP '2025-04-01')::BIGINT // seconds) AS first_after
    FROM served
)
SELECT dataset, make_timestamp(first_missed * seconds * 1000000) AS gap_start,
       make_timestamp(first_after * seconds * 1000000) AS gap_end, first_after - first_missed AS missed_periods
FROM gaps
WHERE first_after > first_missed
