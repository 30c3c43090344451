WITH with_content AS (
    SELECT l.row_id
    FROM letters l, json_each(CASE WHEN try(json_type(properties)) = 'OBJECT' THEN properties ELSE '{}' END) m
    WHERE m.type <> 'NULL'
      AND EXISTS (FROM property_mappings p WHERE p.object_type = l.object_type AND p.source_key = m.key)
)
SELECT *, CASE verdict WHEN 'REQUEUED' THEN 'PENDING' END AS sync_status,
    CASE verdict WHEN 'REQUEUED' THEN 0::BIGINT END AS retry_count
FROM (
    SELECT row_id, object_type,
        CASE WHEN row_id IN (SELECT row_id FROM change_queue) THEN 'IN_QUEUE'
             WHEN target_key IS NULL OR row_id NOT IN (FROM with_content) THEN 'UNSENDABLE'
             WHEN free_from IS NULL THEN 'NO_RECORD'
             WHEN free_from > (FROM clock) THEN 'LOCKED'
             ELSE 'REQUEUED' END AS verdict
    FROM letters LEFT JOIN openings USING (object_type, id_property, target_key)
)
