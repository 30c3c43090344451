WITH RECURSIVE tries AS (
    SELECT row_id, object_type, target_key, last_changed_at, sendable, free_from, retry_count,
        0 AS runs, 'FAILED' AS outcome
    FROM items LEFT JOIN openings USING (object_type, id_property, target_key) WHERE eligible
    UNION ALL
    SELECT * EXCLUDE (answer, place)
        REPLACE (retry_count + (answer = 'FAILED')::INT AS retry_count, runs + 1 AS runs, answer AS outcome)
    FROM (
        SELECT *,
            CASE WHEN NOT sendable OR place < max(place) OVER same_key THEN 'IN_PROGRESS'
                 WHEN bool_and(coalesce(free_from <= (FROM clock) + to_minutes(5 * runs), false)) OVER same_key
                     THEN 'SUCCESS'
                 ELSE 'FAILED' END AS answer
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY object_type, sendable ORDER BY last_changed_at, row_id) - 1 AS place
            FROM tries WHERE outcome = 'FAILED' AND retry_count < 5
        )
        WINDOW same_key AS (PARTITION BY object_type, sendable, place // 100, target_key)
    )
),
last_tries AS (
    SELECT *, (FROM clock) + to_minutes(5 * (runs - 1)) AS tried_at FROM tries
    QUALIFY runs = max(runs) OVER (PARTITION BY row_id)
)
SELECT row_id, coalesce(outcome, sync_status) AS sync_status,
    coalesce(tried_at, sync_attempted_at) AS sync_attempted_at,
    CASE outcome WHEN 'SUCCESS' THEN tried_at ELSE sync_succeeded_at END AS sync_succeeded_at,
    CASE WHEN outcome = 'SUCCESS' THEN NULL WHEN t.retry_count > c.retry_count THEN 'refused'
         ELSE sync_error END AS sync_error,
    coalesce(t.retry_count, c.retry_count) AS retry_count, coalesce(runs, 0) AS runs
FROM changes c LEFT JOIN last_tries t USING (row_id)
