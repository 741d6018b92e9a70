WITH cells AS (
    SELECT 'customer_files' AS source_table, column_name, value
    FROM (FROM customer_files UNION ALL BY NAME SELECT NULL AS path)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (path, content))
    UNION ALL
    SELECT 'customer_feed', column_name, value
    FROM (FROM customer_feed UNION ALL BY NAME SELECT NULL AS name)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (source, name, email, phone, birth_date, country, postal_code, annual_spend, consent)
    )
    UNION ALL
    SELECT 'customers_raw', column_name, value
    FROM (FROM customers_raw UNION ALL BY NAME SELECT NULL AS name)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, email))
    UNION ALL
    SELECT 'customers_clean', column_name, value
    FROM (FROM customers_clean UNION ALL BY NAME SELECT NULL AS customer_name)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_name, customer_email))
    UNION ALL
    SELECT 'subject_requests', column_name, value
    FROM (FROM subject_requests UNION ALL BY NAME SELECT NULL AS email)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (email, kind, delay_reason))
    UNION ALL
    SELECT 'audit_log', column_name, value
    FROM (FROM audit_log UNION ALL BY NAME SELECT NULL AS role)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (role, dataset, action, outcome, source_ip, query_text, verdict))
    UNION ALL
    SELECT 'log_lines', column_name, value
    FROM (FROM log_lines UNION ALL BY NAME SELECT NULL AS line)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (source, line))
), scanned AS (
    SELECT *, [
        lower(piece) FOR piece IN regexp_extract_all(value, '[A-Za-z0-9._%+@-]+')
        IF regexp_matches(piece, '^[^@]+@[^@]+\.[^@]+')
    ] AS addresses
    FROM cells
), addresses AS (
    SELECT source_table, column_name, count(*) AS emails,
           count(*) FILTER (address IN (SELECT lower(trim(customer_email, ' ')) FROM customers_clean)) AS known
    FROM (SELECT DISTINCT source_table, column_name, unnest(addresses) AS address FROM scanned)
    GROUP BY ALL
)
SELECT source_table, column_name, count(value) AS values_scanned,
       count(*) FILTER (len(scanned.addresses) > 0) AS values_with_email,
       coalesce(max(emails), 0) AS distinct_emails, coalesce(max(known), 0) AS known_customers
FROM scanned LEFT JOIN addresses USING (source_table, column_name)
GROUP BY source_table, column_name
