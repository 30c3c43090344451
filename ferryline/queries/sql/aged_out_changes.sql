SELECT c.row_id, c.object_type, c.sync_status,
    (epoch_us((FROM clock)) - epoch_us(c.last_changed_at)) // 60000000 AS age_minutes,
    count(m.property)::INT AS property_count,
    (count(m.property) FILTER (s.newest IS NULL OR s.newest <= c.last_changed_at))::INT AS lost_count
FROM changes c
LEFT JOIN mapped m USING (row_id)
LEFT JOIN (
    SELECT object_type, id_property, target_key, property, max(last_changed_at) AS newest
    FROM changes JOIN mapped USING (row_id) WHERE sync_status = 'SUCCESS' GROUP BY ALL
) s USING (object_type, id_property, target_key, property)
WHERE c.eligible AND c.last_changed_at < (FROM clock) - INTERVAL 10 MINUTE
GROUP BY c.row_id, c.object_type, c.sync_status, c.last_changed_at
