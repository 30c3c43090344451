WITH invoices AS (SELECT DISTINCT id FROM invoice_snapshot WHERE id IS NOT NULL)
SELECT id AS entity_id, deal_id AS target_id, job_key,
    count(*) OVER (PARTITION BY id) = 1 AND count(*) OVER (PARTITION BY deal_id) = 1 AS unambiguous
FROM (SELECT id, regexp_replace(id, '[^0-9]', '', 'g') AS digits FROM invoices ANTI JOIN deals ON job_key = id)
JOIN (SELECT *, regexp_replace(job_key, '[^0-9]', '', 'g') AS digits FROM deals ANTI JOIN invoices ON job_key = id)
    USING (digits)
WHERE digits <> ''
