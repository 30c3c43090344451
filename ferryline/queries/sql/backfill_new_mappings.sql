SELECT object_type, id_property, target_key,
    CASE source_key WHEN 'src_origin' THEN 'origin' ELSE 'revision' END AS property, row_id AS source_row_id,
    CASE WHEN type IN ('ARRAY', 'OBJECT') THEN json_normalize(value) || ''
         WHEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value ->> '$' END AS text_value,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (value ->> '$')::DOUBLE END AS number_value
FROM (
    FROM source_members JOIN changes USING (row_id, object_type)
    WHERE object_type IN ('contacts', 'companies', 'deals') AND source_key IN ('src_origin', 'src_rev')
      AND type <> 'NULL' AND target_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_type, id_property, target_key, source_key
                               ORDER BY last_changed_at DESC, row_id DESC) = 1
)
WHERE NOT eligible
