WITH RECURSIVE sightings AS (
    SELECT id, polled_at, status, row_number() OVER (PARTITION BY id ORDER BY polled_at) AS step,
        coalesce(CASE status
            WHEN 'WO' THEN won_stage IS NOT NULL AND (dealstage = won_stage OR free_from <= polled_at)
            WHEN 'IN' THEN status_code = 'Install Completed' OR free_from <= polled_at
        END, false) AS ok
    FROM usable_polls LEFT JOIN tracked USING (id) LEFT JOIN deal_of_key USING (id)
    LEFT JOIN deals ON deal_id = coalesce(nullif(target_id, ''), found_id)
),
walk AS (
    SELECT id, coalesce(last_known_status, status) AS stored, 0::BIGINT AS step,
        NULL::BOOLEAN AS succeeded, NULL::TIMESTAMPTZ AS polled_at
    FROM tracked FULL JOIN (FROM sightings WHERE step = 1) USING (id)
    UNION ALL
    SELECT id, CASE WHEN fired AND ok THEN status ELSE stored END, step, CASE WHEN fired THEN ok END, polled_at
    FROM (
        SELECT s.*, stored, (stored, status) IN (('QO', 'WO'), ('WO', 'IN')) AS fired
        FROM walk w JOIN sightings s ON s.id = w.id AND s.step = w.step + 1
    )
)
SELECT id, arg_max(stored, step) AS last_known_status,
    count(*) FILTER (succeeded) AS successes, count(*) FILTER (NOT succeeded) AS failures,
    max(polled_at) FILTER (succeeded IS NOT NULL) AS last_fired_at
FROM walk GROUP BY id
