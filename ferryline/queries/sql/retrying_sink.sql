WITH tries AS (
    SELECT *, coalesce(http_status = 429 OR http_status >= 500, false) AS again
    FROM (SELECT batch_id, unnest([1, 2, 3, 4]) AS attempt FROM sent_batches)
    LEFT JOIN replies USING (batch_id, attempt)
    QUALIFY attempt <= coalesce(min(attempt) FILTER (NOT again) OVER (PARTITION BY batch_id), 4)
)
SELECT batch_id, attempt AS attempts, http_status,
    (sum(CASE WHEN http_status = 429 THEN coalesce(retry_after, 10) ELSE 0 END
         + CASE WHEN again THEN [2, 4, 8, 0][attempt] ELSE 0 END) OVER batch)::BIGINT AS waited_seconds,
    CASE WHEN http_status IS NULL THEN 'TIMEOUT' WHEN again THEN 'EXHAUSTED' ELSE 'ANSWERED' END AS outcome
FROM tries WINDOW batch AS (PARTITION BY batch_id)
QUALIFY attempt = max(attempt) OVER batch
