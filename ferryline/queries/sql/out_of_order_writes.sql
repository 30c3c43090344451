WITH writes AS (
    SELECT row_id, object_type, id_property, target_key, property, last_changed_at, sync_succeeded_at
    FROM changes JOIN mapped USING (row_id) WHERE sync_status = 'SUCCESS'
)
SELECT row_id, property, object_type, target_key,
    max(last_changed_at) OVER (
        PARTITION BY object_type, id_property, target_key, property ORDER BY epoch_us(sync_succeeded_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_overwritten_at
FROM writes WHERE target_key IS NOT NULL AND sync_succeeded_at IS NOT NULL
QUALIFY newest_overwritten_at > last_changed_at
