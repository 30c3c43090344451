SELECT row_id, coalesce(c.sync_status, d.status) AS stored_status,
    coalesce(s.inputs, 0) AS sends, coalesce(s.good, 0) AS successes, coalesce(s.bad, 0) AS failures, last_outcome,
    CASE WHEN stored_status IS NULL THEN 'VANISHED'
         WHEN sends = 0 THEN 'NOT_LOGGED'
         WHEN successes >= 2 THEN 'DELIVERED_TWICE'
         WHEN successes > 0 AND stored_status <> 'SUCCESS' THEN 'UNRECORDED'
         WHEN successes = 0 AND stored_status = 'SUCCESS' THEN 'UNCONFIRMED'
         ELSE 'CONSISTENT' END AS finding
FROM changes c
FULL JOIN (SELECT row_id, 'DEAD' AS status FROM letters) d USING (row_id)
FULL JOIN (
    SELECT row_id, count(*) AS inputs,
        count(*) FILTER (outcome = 'SUCCESS') AS good, count(*) FILTER (outcome = 'FAILED') AS bad,
        last(outcome ORDER BY sent_at, batch_id, item_no) AS last_outcome
    FROM reconciled GROUP BY row_id
) s USING (row_id)
