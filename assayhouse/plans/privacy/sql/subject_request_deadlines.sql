WITH timed AS (
    SELECT *, received_at + INTERVAL 30 DAY AS due_at,
           closed_at IS NULL OR closed_at > TIMESTAMP '2025-04-01' AS is_open,
           CASE WHEN is_open THEN TIMESTAMP '2025-04-01' ELSE closed_at END AS ended_at
    FROM subject_requests
)
SELECT case_id, kind, due_at, is_open, greatest(epoch_us(ended_at) - epoch_us(due_at), 0) // 1000000 AS overdue_seconds,
       CASE WHEN ended_at <= due_at THEN 'in_time' WHEN regexp_matches(delay_reason, '[^ ]') THEN 'justified'
            ELSE 'breached' END AS state
FROM timed
