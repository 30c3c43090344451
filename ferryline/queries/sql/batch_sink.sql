SELECT object_type, batch_no,
    (count(*) FILTER (ok))::INT AS accepted, (count(*) FILTER (NOT ok))::INT AS refused,
    CASE WHEN refused = 0 THEN 200 ELSE 207 END AS http_status,
    json_object(
        'results', coalesce(list({id: target_key} ORDER BY target_key) FILTER (ok), []),
        'errors', coalesce(list({id: target_key, message: 'refused'} ORDER BY target_key) FILTER (NOT ok), [])
    )::VARCHAR AS body
FROM (
    SELECT *, coalesce(free_from <= (FROM clock), false) AS ok
    FROM backlog_items LEFT JOIN openings USING (object_type, id_property, target_key)
)
GROUP BY object_type, batch_no
