SELECT c.row_id, coalesce(outcome, sync_status) AS sync_status, sync_attempted_at,
    CASE outcome WHEN 'SUCCESS' THEN (FROM clock) ELSE sync_succeeded_at END AS sync_succeeded_at,
    CASE WHEN outcome IS NULL THEN c.sync_error ELSE r.sync_error END AS sync_error,
    retry_count + CASE outcome WHEN 'FAILED' THEN 1 ELSE 0 END AS retry_count
FROM changes c LEFT JOIN (
    FROM reconciled
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, batch_id DESC, item_no DESC) = 1
) r ON r.row_id = c.row_id AND c.sync_status = 'IN_PROGRESS' AND outcome <> 'UNACKNOWLEDGED'
