WITH judged AS (
    SELECT load_id, coalesce(name <> '', false) AS named,
           coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false) AS reachable
    FROM customer_feed
)
SELECT load_id, count(*) AS records, count(*) FILTER (NOT named) AS name_failures,
       count(*) FILTER (NOT reachable) AS email_failures, count(*) FILTER (named AND reachable) AS passed,
       passed / records AS pass_rate,
       CASE WHEN 1000 * passed >= 995 * records THEN 'published' ELSE 'DQ-failed' END AS status,
       CASE WHEN status = 'published' THEN passed ELSE 0 END AS published_rows
FROM judged
GROUP BY load_id
