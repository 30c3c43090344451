SELECT row_id,
    CASE outcome WHEN 'SKIPPED' THEN 'IN_PROGRESS' ELSE coalesce(outcome, sync_status) END AS sync_status,
    CASE WHEN eligible THEN (FROM clock) ELSE sync_attempted_at END AS sync_attempted_at,
    CASE outcome WHEN 'SUCCESS' THEN (FROM clock) ELSE sync_succeeded_at END AS sync_succeeded_at,
    CASE outcome WHEN 'SUCCESS' THEN NULL WHEN 'FAILED' THEN 'refused' ELSE sync_error END AS sync_error,
    retry_count + CASE outcome WHEN 'FAILED' THEN 1 ELSE 0 END AS retry_count,
    outcome
FROM (
    SELECT *,
        CASE WHEN NOT eligible THEN NULL WHEN NOT sendable THEN 'SKIPPED'
             WHEN free_from <= (FROM clock) THEN 'SUCCESS' ELSE 'FAILED' END AS outcome
    FROM items LEFT JOIN openings USING (object_type, id_property, target_key)
)
