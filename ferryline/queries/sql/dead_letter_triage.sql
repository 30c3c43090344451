SELECT object_type,
    regexp_replace(regexp_replace(coalesce(sync_error, ''), '"[^"]*"', '?', 'g'), '[0-9]+', '#', 'g')
        AS signature,
    count(*) AS letter_count,
    count(DISTINCT (id_property, target_key)) FILTER (target_key IS NOT NULL) AS record_count,
    min(dlq_inserted_at) AS first_inserted_at, max(dlq_inserted_at) AS last_inserted_at,
    min(row_id) AS example_row_id
FROM letters GROUP BY ALL
