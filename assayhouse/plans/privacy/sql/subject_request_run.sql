WITH judged AS (
    SELECT email, load_id, coalesce(name <> '' AND regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false) AS good
    FROM customer_feed
), passing AS (
    SELECT load_id FROM judged GROUP BY load_id HAVING 1000 * count(*) FILTER (good) >= 995 * count(*)
), stored AS (
    SELECT source_table, nullif(lower(trim(email, ' ')), '') AS subject, count(*) AS matches
    FROM (
        SELECT 'customer_feed' AS source_table, email FROM customer_feed
        UNION ALL SELECT 'customers_raw', email FROM customers_raw
        UNION ALL SELECT 'customers_clean', customer_email FROM customers_clean
        UNION ALL SELECT 'quarantine', email FROM judged WHERE NOT good
        UNION ALL SELECT 'published', email FROM judged SEMI JOIN passing USING (load_id) WHERE good
    )
    GROUP BY ALL
), cases AS (
    SELECT case_id, kind, lower(trim(email, ' ')) AS subject,
           bool_or(kind = 'erase') OVER (PARTITION BY lower(trim(email, ' '))) AS erased,
           unnest(['customer_feed', 'customers_raw', 'customers_clean', 'quarantine', 'published']) AS source_table
    FROM subject_requests
    WHERE closed_at IS NULL AND kind IN ('export', 'erase')
)
SELECT case_id, source_table, kind, coalesce(matches, 0) AS rows_found,
       if(kind = 'export', rows_found, 0) AS rows_exported, if(erased, 0, rows_found) AS rows_left
FROM cases LEFT JOIN stored USING (source_table, subject)
