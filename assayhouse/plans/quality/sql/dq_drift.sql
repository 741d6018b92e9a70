WITH amounts AS (
    SELECT load_id, least(greatest(floor(try_cast(annual_spend AS DOUBLE) / 100), -1), 10) AS bin
    FROM customer_feed
    WHERE regexp_full_match(annual_spend, '-?\d{1,10}(\.\d\d?)?')
), bins AS (
    SELECT load_id, unnest(range(-1, 11)) AS bin FROM (SELECT DISTINCT load_id FROM customer_feed)
), shares AS (
    SELECT b.load_id, b.bin, (sum(count(a.bin)) OVER (PARTITION BY b.load_id))::BIGINT AS value_count,
           (count(a.bin) + 0.5) / (value_count + 6) AS share
    FROM bins b LEFT JOIN amounts a ON a.load_id = b.load_id AND a.bin = b.bin
    GROUP BY b.load_id, b.bin
)
SELECT s.load_id, s.value_count, sum((s.share - base.share) * ln(s.share / base.share)) AS psi, psi > 0.2 AS drifted
FROM shares s JOIN shares base ON s.bin = base.bin AND s.load_id > base.load_id
WHERE base.load_id = (SELECT min(load_id) FROM customer_feed)
GROUP BY s.load_id, s.value_count
