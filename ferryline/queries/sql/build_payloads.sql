SELECT row_id, object_type, property_count,
    CASE WHEN NOT readable THEN 'BAD_JSON' WHEN property_count = 0 THEN 'NO_PROPERTIES'
         WHEN target_key IS NULL THEN 'NO_IDENTITY' END AS skip_reason,
    CASE WHEN sendable THEN target_key END AS target_key,
    CASE WHEN sendable THEN id_property END AS id_property,
    CASE WHEN sendable THEN payload::VARCHAR END AS payload
FROM items
