SELECT row_id, object_type,
    CASE WHEN property_count = 0 THEN 'NO_PROPERTIES' WHEN target_key IS NULL THEN 'NO_IDENTITY'
         ELSE 'UNANSWERED' END AS cause,
    CASE WHEN sendable THEN 'PENDING' ELSE 'IN_PROGRESS' END AS next_status,
    retry_count
FROM items
WHERE sync_status = 'IN_PROGRESS'
  AND (sync_attempted_at IS NULL OR sync_attempted_at < (FROM clock) - INTERVAL 540 SECOND)
