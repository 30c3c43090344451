SELECT row_id, coalesce(NOT exhausted, false) AS in_queue,
    coalesce(n, exhausted::BIGINT) AS dead_rows,
    coalesce(earliest, CASE WHEN exhausted THEN (FROM clock) END) AS first_inserted_at
FROM (SELECT row_id, sync_status = 'FAILED' AND retry_count >= 5 AS exhausted FROM changes)
FULL JOIN (SELECT row_id, count(*) AS n, min(dlq_inserted_at) AS earliest FROM dead_letters GROUP BY row_id)
    USING (row_id)
