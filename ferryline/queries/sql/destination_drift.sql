SELECT object_type, record_id AS target_id, property, row_id,
    CASE WHEN h.kind IS NULL THEN 'MISSING' ELSE 'DIFFERENT' END AS drift
FROM (
    SELECT * FROM changes JOIN mapped USING (row_id)
    JOIN openings USING (object_type, id_property, target_key)
    WHERE sync_status = 'SUCCESS'
    QUALIFY row_number() OVER (
        PARTITION BY object_type, record_id, property
        ORDER BY sync_succeeded_at DESC NULLS LAST, last_changed_at DESC, row_id DESC) = 1
) e LEFT JOIN held h USING (object_type, record_id, property)
WHERE (e.kind, e.text_value, e.number_value) IS DISTINCT FROM (h.kind, h.text_value, h.number_value)
