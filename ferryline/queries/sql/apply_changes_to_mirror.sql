WITH written AS (
    SELECT object_type, record_id, property, text_value, number_value, row_id AS set_by
    FROM changes JOIN mapped USING (row_id) JOIN matches USING (object_type, id_property, target_key)
    WHERE eligible AND free_from <= (FROM clock)
    QUALIFY row_number() OVER (PARTITION BY object_type, record_id, property
                               ORDER BY last_changed_at DESC, row_id DESC) = 1
)
SELECT * RENAME (record_id AS target_id) FROM written
UNION ALL
SELECT object_type, record_id, property, text_value, number_value, NULL
FROM held ANTI JOIN written USING (object_type, record_id, property)
