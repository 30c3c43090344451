SELECT * FROM synced_state
