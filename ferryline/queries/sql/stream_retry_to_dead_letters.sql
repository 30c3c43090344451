WITH with_content AS (
    SELECT a.row_id
    FROM arrivals a, json_each(CASE WHEN try(json_type(properties)) = 'OBJECT' THEN properties ELSE '{}' END) m
    WHERE m.type <> 'NULL'
      AND EXISTS (FROM property_mappings p WHERE p.object_type = a.object_type AND p.source_key = m.key)
),
addressed AS (
    SELECT row_id, object_type, poll_at, unnest([1, 2, 3, 4, 5]) AS try_no,
        CASE WHEN target_id <> '' THEN ''
             WHEN business_key <> '' AND business_key_property <> '' THEN business_key_property
        END AS id_property,
        CASE WHEN id_property = '' THEN target_id WHEN id_property <> '' THEN business_key END AS target_key
    FROM arrivals
),
first_successes AS (
    SELECT row_id, poll_at, target_key IS NOT NULL AND row_id IN (FROM with_content) AS sendable,
        min(try_no) FILTER (free_from <= poll_at + to_minutes(5 * (try_no - 1))) AS success_no
    FROM addressed LEFT JOIN openings USING (object_type, id_property, target_key)
    GROUP BY row_id, poll_at, target_key
)
SELECT row_id,
    CASE WHEN NOT sendable THEN 'SKIPPED' WHEN success_no IS NULL THEN 'DEAD' ELSE 'SUCCESS' END AS outcome,
    CASE WHEN sendable THEN coalesce(success_no, 5) ELSE 0 END AS tries,
    poll_at + to_minutes(5 * greatest(tries - 1, 0)) AS settled_at
FROM first_successes
