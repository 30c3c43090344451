SELECT object_type, batch_no, count(*)::INT AS item_count,
    arg_min(row_id, place) AS first_row_id, arg_max(row_id, place) AS last_row_id,
    json_object('inputs', list(payload ORDER BY place))::VARCHAR AS body
FROM backlog_items GROUP BY object_type, batch_no
