WITH deciding AS (
    SELECT t.id, t.last_known_status, t.first_seen_at, r.*,
        coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM tracked t JOIN deal_replies r ON entity_id = t.id
    WHERE (transition, last_known_status) IN (('QO_TO_WO', 'QO'), ('WO_TO_IN', 'WO'))
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY ok DESC, called_at DESC, call_id DESC) = 1
)
SELECT * FROM tracked ANTI JOIN deciding USING (id)
UNION ALL
SELECT id, CASE WHEN ok THEN right(transition, 2) ELSE last_known_status END,
    first_seen_at, (FROM clock), target_id,
    CASE WHEN ok THEN 'SUCCESS' ELSE 'FAILED' END,
    CASE WHEN NOT ok THEN left(coalesce(error, 'request failed'), 1024) END,
    CASE WHEN NOT ok THEN NULL WHEN transition = 'QO_TO_WO' THEN 'WON (QO→WO) - ' ELSE 'Install Completed - ' END
        || '2025-04-01T00:00:00Z'
FROM deciding
