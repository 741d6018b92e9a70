SELECT ts::DATE AS log_date, count(*) AS requests,
       count(*) FILTER (
           epoch_us(TIMESTAMP '2025-04-01') - epoch_us(ts) > greatest(retention_days, 365)::HUGEINT * 86400000000
       ) AS expired,
       requests - expired AS retained
FROM (SELECT DISTINCT request_id, ts, dataset FROM audit_log) LEFT JOIN dataset_catalog USING (dataset)
GROUP BY log_date
