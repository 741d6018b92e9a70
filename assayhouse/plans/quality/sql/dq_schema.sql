WITH cells AS (
    SELECT load_id, 'birth_date' AS column_name, birth_date AS value,
           regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
               AND try_cast(value AS DATE) IS NOT NULL AS fits
    FROM customer_feed
    UNION ALL
    SELECT load_id, 'annual_spend', annual_spend, regexp_full_match(annual_spend, '-?\d{1,10}(\.\d\d?)?')
    FROM customer_feed
    UNION ALL
    SELECT load_id, 'consent', consent, lower(consent) IN ('true', 'false') FROM customer_feed
    UNION ALL
    SELECT load_id, 'loyalty_tier', NULL, NULL FROM customer_feed
)
SELECT load_id, column_name, column_name <> 'loyalty_tier' AS present, count(value) AS checked,
       count(value) FILTER (NOT fits) AS misfits, misfits / nullif(checked, 0) AS misfit_rate
FROM cells
GROUP BY load_id, column_name
