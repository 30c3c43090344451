SELECT * FROM synced_queue
