SELECT date_trunc('month', ts)::DATE AS month, action, count(*) AS requests,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(*) FILTER (role IS NULL AND action <> 'login') AS no_role,
       count(*) FILTER (dataset IS NULL AND action <> 'login') AS no_dataset,
       count(*) FILTER (source_ip IS NULL) AS no_source_ip,
       count(*) FILTER (
           user_id IS NULL OR source_ip IS NULL OR (action <> 'login' AND (role IS NULL OR dataset IS NULL))
       ) AS incomplete
FROM (SELECT DISTINCT * FROM audit_log)
GROUP BY month, action
