SELECT row_id, property, object_type, kind, text_value, number_value
FROM mapped JOIN changes USING (row_id)
