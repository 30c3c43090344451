SELECT object_type, id_property, target_key, property, row_id, change_count, text_value, number_value
FROM net_values
