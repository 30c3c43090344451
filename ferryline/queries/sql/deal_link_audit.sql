SELECT id, coalesce(hits, 0) AS key_matches,
    CASE WHEN coalesce(target_id, '') = '' THEN 'EMPTY' WHEN deal_id IS NULL THEN 'DELETED'
         WHEN job_key = id AND job_key <> '' THEN 'OK' ELSE 'OTHER_KEY' END AS cache_state,
    CASE WHEN target_id <> '' THEN count(*) OVER (PARTITION BY target_id) - 1 ELSE 0 END AS shared_with
FROM tracked LEFT JOIN deal_of_key USING (id) LEFT JOIN deals ON deal_id = target_id
