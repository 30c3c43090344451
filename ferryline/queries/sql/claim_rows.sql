SELECT row_id,
    CASE WHEN claimed THEN 'IN_PROGRESS' ELSE sync_status END AS sync_status,
    CASE WHEN claimed THEN (FROM clock) ELSE sync_attempted_at END AS sync_attempted_at,
    sync_succeeded_at, sync_error, retry_count, claimed
FROM (SELECT *, eligible AND last_changed_at >= (FROM clock) - INTERVAL 10 MINUTE AS claimed FROM changes)
