WITH notices AS (
    SELECT owner_id, review.notified_at, review.decided_at, review.notified_at + INTERVAL 7 DAY AS deadline,
           coalesce(review.decided_at <= TIMESTAMP '2025-04-01', false) AS answered
    FROM (SELECT dataset, unnest(reviews) AS review FROM access_grants) JOIN dataset_catalog USING (dataset)
    WHERE owner_id IS NOT NULL AND review.notified_at <= TIMESTAMP '2025-04-01'
)
SELECT owner_id, date_trunc('quarter', notified_at)::DATE AS quarter, count(*) AS reviews,
       count(*) FILTER (answered AND decided_at <= deadline) AS on_time,
       count(*) FILTER (answered AND decided_at > deadline) AS late,
       count(*) FILTER (NOT answered AND deadline < TIMESTAMP '2025-04-01') AS overdue,
       reviews - on_time - late - overdue AS pending
FROM notices
GROUP BY owner_id, quarter
