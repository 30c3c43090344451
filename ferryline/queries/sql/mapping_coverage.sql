SELECT object_type, source_key, target_property, count(type) AS row_count,
    count(*) FILTER (type = 'NULL') AS null_count,
    count(*) FILTER (type = 'VARCHAR') AS string_count,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
    count(*) FILTER (type = 'BOOLEAN') AS boolean_count,
    count(*) FILTER (type IN ('ARRAY', 'OBJECT')) AS nested_count
FROM source_members FULL JOIN property_mappings USING (object_type, source_key)
GROUP BY ALL
