SELECT 'queue' AS flow, arg_min(first_row, first_place) AS request_key, sum(n)::INT AS items,
    (count(*) FILTER (accepted AND NOT named_in_error))::INT AS successes,
    (count(*) FILTER (named_in_error))::INT AS failures,
    sum(n)::INT - successes - failures AS unacknowledged, sum(unnamed)::INT AS orphans
FROM (
    SELECT object_type, batch_no, count(*) AS n, min(place) AS first_place, arg_min(row_id, place) AS first_row,
        bool_or(ok) AS accepted, bool_or(NOT ok AND id_property = '') AS named_in_error,
        count(*) FILTER (NOT ok AND id_property <> '') AS unnamed
    FROM (
        SELECT *, coalesce(free_from <= (FROM clock), false) AS ok
        FROM backlog_items LEFT JOIN openings USING (object_type, id_property, target_key)
    )
    GROUP BY object_type, batch_no, target_key
)
GROUP BY object_type, batch_no
UNION ALL
SELECT 'invoice', id, 1, succeeds::INT, (NOT succeeds)::INT, 0, 0 FROM decisions WHERE action = 'SEND'
