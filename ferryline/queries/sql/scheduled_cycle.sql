SELECT table_name, status, count(DISTINCT id) AS id_count,
    count(DISTINCT id) FILTER (stamp = (FROM clock)) AS touched
FROM (
    SELECT 'change_queue' AS table_name, sync_status AS status, row_id AS id, sync_attempted_at AS stamp
    FROM synced_queue WHERE sync_status <> 'FAILED' OR retry_count < 5
    UNION ALL
    SELECT 'dead_letters', 'DEAD', row_id, dlq_inserted_at FROM dead_letters
    UNION ALL
    SELECT 'dead_letters', 'DEAD', row_id, (FROM clock)
    FROM synced_queue ANTI JOIN dead_letters USING (row_id) WHERE sync_status = 'FAILED' AND retry_count >= 5
    UNION ALL
    SELECT 'invoice_state', last_known_status, id, last_updated_at FROM synced_state
)
GROUP BY table_name, status
