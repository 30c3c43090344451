WITH answers AS (
    SELECT object_type, batch_no, bool_and(coalesce(free_from <= (FROM clock), false)) AS ok
    FROM backlog_items LEFT JOIN openings USING (object_type, id_property, target_key)
    GROUP BY object_type, batch_no, target_key
)
SELECT *, fetched - skipped - successes - failures AS unacknowledged
FROM (
    SELECT (SELECT count(*) FROM items WHERE eligible) AS fetched,
        (SELECT count(*) FROM items WHERE eligible AND NOT sendable) AS skipped,
        count(DISTINCT (object_type, batch_no)) AS batches,
        count(*) FILTER (ok) AS successes, count(*) FILTER (NOT ok) AS failures
    FROM answers
)
