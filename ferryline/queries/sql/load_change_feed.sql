WITH checked AS (
    SELECT *,
        CASE WHEN row_id IS NULL THEN 'row_id' WHEN object_type IS NULL THEN 'object_type'
             WHEN NOT coalesce(json_valid(properties), false) THEN 'properties'
             WHEN last_changed_at IS NULL THEN 'last_changed_at' END AS bad_column
    FROM change_feed
),
classified AS (
    SELECT *,
        CASE WHEN bad_column IS NOT NULL THEN 'REJECTED'
             WHEN row_id IN (SELECT row_id FROM change_queue) THEN 'KNOWN'
             WHEN row_number() OVER (PARTITION BY row_id, bad_column ORDER BY received_at, arrival_id) > 1
                 THEN 'REPEAT'
             ELSE 'INSERTED' END AS verdict
    FROM checked
)
SELECT arrival_id, row_id, verdict, bad_column,
    CASE verdict WHEN 'INSERTED' THEN coalesce(sync_status, 'PENDING') END AS sync_status,
    CASE verdict WHEN 'INSERTED' THEN coalesce(retry_count, 0) END AS retry_count,
    CASE verdict WHEN 'INSERTED' THEN make_timestamp(epoch_us(last_changed_at))::DATE END AS change_date
FROM classified
