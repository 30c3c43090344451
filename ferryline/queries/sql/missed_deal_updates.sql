WITH linked AS (
    SELECT * FROM usable LEFT JOIN tracked USING (id) LEFT JOIN deal_of_key USING (id)
    JOIN deals ON deal_id = coalesce(nullif(target_id, ''), found_id)
)
SELECT id AS entity_id, 'dealstage' AS property, deal_id AS target_id, won_stage AS wanted, dealstage AS actual
FROM linked
WHERE (status = 'IN' OR (status = 'WO' AND last_known_status IS DISTINCT FROM 'QO'))
  AND won_stage IS NOT NULL AND dealstage IS DISTINCT FROM won_stage
UNION ALL
SELECT id, 'status_code', deal_id, 'Install Completed', status_code
FROM linked
WHERE status = 'IN' AND last_known_status IS DISTINCT FROM 'WO'
  AND status_code IS DISTINCT FROM 'Install Completed'
