UNPIVOT (
    SELECT
        count(*) FILTER (row_id IN (SELECT row_id FROM change_queue GROUP BY row_id HAVING count(*) > 1))
            AS queue_repeated,
        count(*) FILTER (sync_status NOT IN ('PENDING', 'IN_PROGRESS', 'SUCCESS', 'FAILED')) AS unknown_status,
        count(*) FILTER (NOT readable) AS bad_properties,
        count(*) FILTER (sync_status IN ('IN_PROGRESS', 'SUCCESS', 'FAILED') AND sync_attempted_at IS NULL)
            AS missing_attempt,
        count(*) FILTER (sync_status = 'SUCCESS' AND sync_succeeded_at IS NULL) AS missing_success_time,
        count(*) FILTER (sync_status = 'FAILED' AND sync_error IS NULL) AS missing_error,
        count(*) FILTER (sync_status = 'PENDING' AND retry_count >= 5) AS pending_over_cap,
        count(*) FILTER (sync_succeeded_at < last_changed_at) AS success_before_change,
        count(*) FILTER (row_id IN (SELECT row_id FROM dead_letters)) AS also_dead,
        (SELECT count(*) FROM invoice_snapshot WHERE id IS NULL OR status IS NULL) AS snapshot_null,
        (SELECT count(id) FROM (SELECT id FROM invoice_snapshot GROUP BY id HAVING count(DISTINCT status) > 1))
            AS snapshot_conflict,
        (SELECT count(*) FROM (SELECT id FROM invoice_state GROUP BY id HAVING count(*) > 1)) AS state_repeated
    FROM changes
) ON COLUMNS(*) INTO NAME rule VALUE violations
