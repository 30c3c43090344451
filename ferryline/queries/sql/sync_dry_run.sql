SELECT scope, object_type, count(*) AS fetched, count(*) FILTER (NOT sendable) AS skipped,
    (fetched - skipped + 99) // 100 AS batches
FROM (SELECT 'next_run' AS scope, * FROM next_run UNION ALL SELECT 'backlog', * FROM items WHERE eligible)
GROUP BY scope, object_type
