WITH RECURSIVE links AS (
    SELECT DISTINCT object_type, target_id, business_key_property, business_key FROM changes
    WHERE target_id <> '' AND business_key_property <> '' AND business_key <> ''
),
reach AS (
    SELECT object_type, target_id, target_id AS reached FROM changes WHERE target_id <> ''
    UNION
    SELECT r.object_type, r.target_id, b.target_id
    FROM reach r
    JOIN links a ON a.object_type = r.object_type AND a.target_id = r.reached
    JOIN links b ON b.object_type = a.object_type AND b.business_key = a.business_key
        AND b.business_key_property = a.business_key_property
),
ids AS (SELECT object_type, target_id, min(reached) AS cluster_id FROM reach GROUP BY ALL),
identities AS (
    SELECT object_type, '' AS id_property, target_id AS target_key, cluster_id FROM ids
    UNION ALL
    SELECT object_type, business_key_property, business_key, min(cluster_id)
    FROM changes LEFT JOIN ids USING (object_type, target_id)
    WHERE business_key_property <> '' AND business_key <> '' GROUP BY ALL
)
SELECT *, count(*) FILTER (id_property = '') OVER cluster AS id_count,
    CASE WHEN cluster_id IS NULL THEN 1 ELSE count(*) FILTER (id_property <> '') OVER cluster END AS key_count
FROM identities WINDOW cluster AS (PARTITION BY object_type, cluster_id)
