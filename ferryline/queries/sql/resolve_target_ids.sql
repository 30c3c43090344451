SELECT id, CASE WHEN t.target_id <> '' THEN t.target_id ELSE coalesce(found_id, t.target_id) END AS target_id,
    CASE WHEN t.target_id <> '' THEN 'CACHE' WHEN found_id IS NOT NULL THEN 'LOOKUP' ELSE 'NONE' END AS origin
FROM tracked t LEFT JOIN deal_of_key USING (id)
