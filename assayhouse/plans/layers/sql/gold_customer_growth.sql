WITH counts AS (
    SELECT coalesce(nullif(lower(trim(regexp_extract(customer_email, '@([^@]*)$', 1), ' ')), ''), '(none)') AS domain,
           date_trunc('month', created_at)::DATE AS month, count(*) AS new_customers
    FROM customers_clean
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(new_customers) OVER (PARTITION BY domain ORDER BY month))::BIGINT AS total_customers,
       new_customers / sum(new_customers) OVER (PARTITION BY month) AS month_share
FROM counts
