SELECT row_id, arrival_id, object_type, last_changed_at, poll_at,
    last_changed_at < poll_at - INTERVAL 10 MINUTE AS late
FROM arrivals
