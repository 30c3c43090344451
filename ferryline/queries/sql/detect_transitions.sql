SELECT id AS entity_id, previous_status, current_status, transition, cached_id AS target_id
FROM transitions ORDER BY id
