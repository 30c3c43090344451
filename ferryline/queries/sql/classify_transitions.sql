SELECT id AS entity_id, transition, deal_id AS target_id, wanted, action, message FROM decisions
