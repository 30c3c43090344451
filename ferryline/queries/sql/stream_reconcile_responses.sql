WITH chosen AS (
    SELECT b.batch_id, len(inputs) AS n, attempt, broken
    FROM sent_batches b
    LEFT JOIN replies r ON r.batch_id = b.batch_id
        AND called_at BETWEEN sent_at AND sent_at + INTERVAL 540 SECOND
    QUALIFY row_number() OVER (PARTITION BY b.batch_id ORDER BY attempt DESC) = 1
),
answered_keys AS (
    SELECT batch_id, attempt, bool_or(kind = 'error') AS refused
    FROM entries SEMI JOIN sent_items USING (batch_id, target_key) GROUP BY batch_id, attempt, target_key
)
SELECT batch_id, attempt,
    CASE WHEN attempt IS NULL THEN 'UNANSWERED' WHEN broken THEN 'BROKEN' ELSE 'ANSWERED' END AS verdict,
    (count(*) FILTER (NOT broken AND NOT refused))::INT AS successes,
    (CASE WHEN broken THEN n ELSE count(*) FILTER (refused) END)::INT AS failures,
    (n - successes - failures)::INT AS unacknowledged
FROM chosen LEFT JOIN answered_keys USING (batch_id, attempt)
GROUP BY batch_id, attempt, broken, n
