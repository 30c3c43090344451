SELECT id AS job_key, found_id AS target_id, coalesce(hits, 0) AS hit_count
FROM (SELECT DISTINCT id FROM invoice_snapshot WHERE id <> '') LEFT JOIN deal_of_key USING (id)
