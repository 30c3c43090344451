WITH later_view AS (
    SELECT id, last(status ORDER BY polled_at, strength) AS status
    FROM (SELECT id, status, polled_at, 1 AS strength FROM usable_polls
          UNION ALL SELECT id, status, (FROM clock), 0 FROM usable)
    GROUP BY id
),
second_run AS (
    SELECT *, TIMESTAMPTZ '2025-04-03 00:00:00+00' AS later,
        coalesce((last_known_status = 'QO' AND status = 'WO') OR (last_known_status = 'WO' AND status = 'IN'), false)
            AS fired,
        CASE status WHEN 'WO' THEN won_stage ELSE 'Install Completed' END AS wanted,
        fired AND wanted IS NOT NULL AND coalesce(
            wanted = CASE status WHEN 'WO' THEN dealstage ELSE status_code END OR free_from <= later, false
        ) AS succeeds
    FROM synced_state FULL JOIN later_view USING (id) LEFT JOIN deal_of_key USING (id)
    LEFT JOIN deals ON deal_id = coalesce(nullif(target_id, ''), found_id)
)
SELECT 'change_queue' AS table_name, row_id AS id, sync_status AS status, sync_attempted_at AS stamped_at,
    NULL::VARCHAR AS last_sync_status, NULL::VARCHAR AS audit_note
FROM synced_queue WHERE sync_status <> 'FAILED' OR retry_count < 5
UNION ALL
SELECT 'dead_letters', row_id, 'DEAD', dlq_inserted_at, NULL, NULL FROM letters
UNION ALL
SELECT 'dead_letters', row_id, 'DEAD', (FROM clock), NULL, NULL
FROM synced_queue ANTI JOIN dead_letters USING (row_id) WHERE sync_status = 'FAILED' AND retry_count >= 5
UNION ALL
SELECT 'invoice_state', id, CASE WHEN succeeds THEN status ELSE coalesce(last_known_status, status) END,
    CASE WHEN fired OR last_known_status IS NULL THEN later ELSE last_updated_at END,
    CASE WHEN succeeds THEN 'SUCCESS' WHEN fired THEN 'FAILED' ELSE last_sync_status END,
    CASE WHEN NOT fired THEN audit_note
         WHEN succeeds THEN CASE status WHEN 'WO' THEN 'WON (QO→WO) - ' ELSE 'Install Completed - ' END
             || '2025-04-03T00:00:00Z' END
FROM second_run
