SELECT object_type, id_property, target_key, record_id, count(*)::INT AS wanted_count,
    (count(*) FILTER ((w.kind, w.text_value, w.number_value)
                      IS DISTINCT FROM (h.kind, h.text_value, h.number_value)))::INT AS differing_count,
    CASE WHEN record_id IS NULL THEN 'NO_RECORD' WHEN differing_count = 0 THEN 'NOOP' ELSE 'SEND' END AS verdict
FROM net_values w
LEFT JOIN openings USING (object_type, id_property, target_key)
LEFT JOIN held h USING (object_type, record_id, property)
GROUP BY object_type, id_property, target_key, record_id
