WITH answers AS (
    SELECT row_id,
        CASE WHEN place < max(place) OVER same_key THEN 'UNACKNOWLEDGED'
             WHEN bool_and(coalesce(free_from <= (FROM clock), false)) OVER same_key THEN 'SUCCESS'
             ELSE 'FAILED' END AS answer
    FROM backlog_items LEFT JOIN openings USING (object_type, id_property, target_key)
    WINDOW same_key AS (PARTITION BY object_type, batch_no, target_key)
)
SELECT row_id,
    CASE WHEN answer IN ('SUCCESS', 'FAILED') THEN answer WHEN eligible THEN 'IN_PROGRESS'
         ELSE sync_status END AS sync_status,
    CASE WHEN eligible THEN (FROM clock) ELSE sync_attempted_at END AS sync_attempted_at,
    CASE answer WHEN 'SUCCESS' THEN (FROM clock) ELSE sync_succeeded_at END AS sync_succeeded_at,
    CASE answer WHEN 'SUCCESS' THEN NULL WHEN 'FAILED' THEN 'refused' ELSE sync_error END AS sync_error,
    retry_count + CASE answer WHEN 'FAILED' THEN 1 ELSE 0 END AS retry_count,
    CASE WHEN eligible THEN coalesce(answer, 'SKIPPED') END AS outcome
FROM changes LEFT JOIN answers USING (row_id)
