SELECT id AS entity_id, deal_id AS target_id,
    CASE transition WHEN 'QO_TO_WO' THEN 'dealstage' ELSE 'status_code' END AS property,
    wanted AS new_value, note AS audit_note, succeeds AS accepted
FROM decisions WHERE action = 'SEND'
