SELECT target_id, deal_id IS NOT NULL AS found, pipeline, dealstage, status_code,
    CASE WHEN deal_id IS NULL THEN 'no such record' END AS error
FROM (SELECT DISTINCT target_id FROM invoice_state WHERE target_id <> '')
LEFT JOIN deals ON deal_id = target_id
