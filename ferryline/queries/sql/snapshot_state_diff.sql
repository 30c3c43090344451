SELECT id, last_known_status AS stored_status, status AS seen_status,
    CASE WHEN listed IS NULL THEN 'GONE' WHEN status IS NULL THEN 'UNUSABLE'
         WHEN last_known_status IS NULL THEN 'NEW'
         WHEN (last_known_status, status) IN (('QO', 'WO'), ('WO', 'IN')) THEN 'TRANSITION'
         WHEN (last_known_status, status) = ('QO', 'IN') THEN 'JUMP'
         WHEN (last_known_status, status) IN (('WO', 'QO'), ('IN', 'QO'), ('IN', 'WO')) THEN 'REVERSAL'
         ELSE 'OTHER' END AS difference
FROM (SELECT DISTINCT id, true AS listed FROM invoice_snapshot WHERE id IS NOT NULL)
LEFT JOIN usable USING (id) FULL JOIN tracked USING (id)
WHERE NOT coalesce(last_known_status = status, false)
