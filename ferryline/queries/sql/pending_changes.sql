SELECT row_id, (row_number() OVER (ORDER BY last_changed_at, row_id))::INT AS place, object_type,
    target_id, business_key, business_key_property, properties, retry_count, last_changed_at
FROM next_run
