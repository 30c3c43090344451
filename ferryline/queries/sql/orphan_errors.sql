SELECT batch_id, attempt, entry_no, target_key,
    CASE WHEN target_key IS NULL THEN 'NO_KEY'
         WHEN batch_id NOT IN (SELECT batch_id FROM sent_batches) THEN 'NO_BATCH'
         ELSE 'NOT_SENT' END AS reason,
    message
FROM entries ANTI JOIN sent_items USING (batch_id, target_key)
WHERE kind = 'error'
