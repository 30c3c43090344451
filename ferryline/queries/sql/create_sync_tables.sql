SELECT table_name, date_name, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (
    SELECT 'change_queue' AS table_name,
        make_timestamp(epoch_us(last_changed_at))::DATE::VARCHAR AS date_name, row_id AS id
    FROM change_queue
    UNION ALL
    SELECT 'dead_letters', make_timestamp(epoch_us(dlq_inserted_at))::DATE::VARCHAR, row_id FROM dead_letters
    UNION ALL
    SELECT 'invoice_state', 'all', id FROM invoice_state
)
GROUP BY ALL
