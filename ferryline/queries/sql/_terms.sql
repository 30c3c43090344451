-- Terms shared by all statements. Each statement is appended to these and uses those that it needs.
WITH RECURSIVE
clock AS (SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS run_time),

-- The queue
changes AS (
    SELECT DISTINCT *,
        sync_status IN ('PENDING', 'FAILED') AND retry_count < 5 AS eligible,
        CASE WHEN target_id <> '' THEN ''
             WHEN business_key <> '' AND business_key_property <> '' THEN business_key_property
        END AS id_property,
        CASE WHEN target_id <> '' THEN target_id
             WHEN business_key <> '' AND business_key_property <> '' THEN business_key
        END AS target_key,
        CASE WHEN json_valid(properties) THEN json_type(properties) = 'OBJECT' ELSE false
        END AS readable,
        make_timestamp(epoch_us(last_changed_at))::DATE AS change_date
    FROM change_queue
),
source_members AS (
    SELECT c.row_id, c.object_type, m.key AS source_key, m.type, m.value
    FROM changes c, json_each(CASE WHEN c.readable THEN c.properties ELSE '{}' END) m
),
mapped AS (
    SELECT row_id, target_property AS property,
        CASE WHEN type IN ('ARRAY', 'OBJECT') THEN to_json(json_normalize(value) || '') ELSE value
        END AS json_value,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN type = 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS kind,
        CASE WHEN kind <> 'number' THEN json_value ->> '$' END AS text_value,
        CASE WHEN kind = 'number' THEN (json_value ->> '$')::DOUBLE END AS number_value
    FROM source_members JOIN property_mappings USING (object_type, source_key)
    WHERE type <> 'NULL'
),
items AS (
    SELECT c.*, coalesce(m.n, 0)::INT AS property_count,
        m.n IS NOT NULL AND target_key IS NOT NULL AS sendable,
        CASE WHEN id_property = '' THEN json_object('id', target_key, 'properties', m.bag)
             ELSE json_object('id', target_key, 'idProperty', id_property, 'properties', m.bag)
        END AS payload
    FROM changes c LEFT JOIN (
        SELECT row_id, count(*) AS n, json_group_object(property, json_value) AS bag
        FROM mapped GROUP BY row_id
    ) m USING (row_id)
),
next_run AS (
    SELECT * FROM items
    WHERE eligible AND last_changed_at >= (FROM clock) - INTERVAL 10 MINUTE
    ORDER BY last_changed_at, row_id LIMIT 5000
),
backlog_items AS (
    SELECT *,
        row_number() OVER (PARTITION BY object_type ORDER BY last_changed_at, row_id) - 1 AS place,
        place // 100 AS batch_no
    FROM items WHERE eligible AND sendable
),
net_values AS (
    SELECT *, count(*) OVER (PARTITION BY object_type, id_property, target_key, property) AS change_count
    FROM changes JOIN mapped USING (row_id)
    WHERE eligible AND target_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_type, id_property, target_key, property
                               ORDER BY last_changed_at DESC, row_id DESC) = 1
),
arrivals AS (
    SELECT *, to_timestamp(ceil(epoch_us(received_at) / 300000000) * 300) AS poll_at
    FROM change_feed
    WHERE row_id IS NOT NULL AND object_type IS NOT NULL
      AND properties IS NOT NULL AND last_changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at, arrival_id) = 1
),
letters AS (
    SELECT *,
        CASE WHEN target_id <> '' THEN ''
             WHEN business_key <> '' AND business_key_property <> '' THEN business_key_property
        END AS id_property,
        CASE WHEN id_property = '' THEN target_id WHEN id_property <> '' THEN business_key
        END AS target_key
    FROM dead_letters
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY dlq_inserted_at DESC) = 1
),

-- The mirror
matches AS (
    SELECT object_type, '' AS id_property, target_id AS target_key, target_id AS record_id,
        coalesce(locked_until, '-infinity') AS free_from
    FROM crm_records
    UNION ALL
    SELECT object_type, business_key_property, business_key, target_id,
        coalesce(locked_until, '-infinity')
    FROM crm_records WHERE business_key_property <> ''
),
openings AS (
    SELECT object_type, id_property, target_key, min(free_from) AS free_from,
        max(record_id) AS record_id
    FROM matches GROUP BY ALL
),
held AS (
    SELECT r.object_type, r.target_id AS record_id, m.key AS property,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN m.type = 'BOOLEAN' THEN 'boolean'
             WHEN m.type = 'VARCHAR' THEN 'string' ELSE 'nested' END AS kind,
        CASE WHEN kind = 'nested' THEN json_normalize(m.value) || ''
             WHEN kind <> 'number' THEN m.value ->> '$' END AS text_value,
        CASE WHEN kind = 'number' THEN (m.value ->> '$')::DOUBLE END AS number_value
    FROM crm_records r,
        json_each(CASE WHEN try(json_type(r.properties)) = 'OBJECT' THEN r.properties ELSE '{}' END) m
    WHERE m.type <> 'NULL'
),

-- The queue after one scheduled run
next_run_outcomes AS (
    SELECT row_id,
        CASE WHEN row_number() OVER (same_key ORDER BY last_changed_at DESC, row_id DESC) > 1 THEN NULL
             WHEN bool_and(coalesce(free_from <= (FROM clock), false)) OVER same_key THEN 'SUCCESS'
             ELSE 'FAILED' END AS outcome
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY object_type ORDER BY last_changed_at, row_id) - 1)
                  // 100 AS batch_no
        FROM next_run WHERE sendable
    ) LEFT JOIN openings USING (object_type, id_property, target_key)
    WINDOW same_key AS (PARTITION BY object_type, batch_no, target_key)
),
synced_queue AS (
    SELECT c.row_id,
        coalesce(outcome, CASE WHEN t.row_id IS NULL THEN c.sync_status ELSE 'IN_PROGRESS' END)
            AS sync_status,
        CASE WHEN t.row_id IS NULL THEN c.sync_attempted_at ELSE (FROM clock) END AS sync_attempted_at,
        CASE outcome WHEN 'SUCCESS' THEN (FROM clock) ELSE c.sync_succeeded_at END AS sync_succeeded_at,
        CASE outcome WHEN 'SUCCESS' THEN NULL WHEN 'FAILED' THEN 'refused' ELSE c.sync_error
        END AS sync_error,
        c.retry_count + CASE outcome WHEN 'FAILED' THEN 1 ELSE 0 END AS retry_count
    FROM changes c
    LEFT JOIN next_run t ON t.row_id = c.row_id
    LEFT JOIN next_run_outcomes o ON o.row_id = c.row_id
),

-- Recorded batches and replies
replies AS (
    SELECT DISTINCT *,
        coalesce(try(json_type(body)) = 'OBJECT', false) AS readable,
        http_status IS NULL OR http_status = 429 OR http_status >= 500 OR NOT readable AS broken
    FROM batch_replies
),
entries AS (
    SELECT batch_id, attempt, 'result' AS kind, e.key::INT AS entry_no,
        nullif(e.value ->> '$.id', '') AS target_key, NULL::VARCHAR AS message
    FROM replies, json_each(CASE WHEN readable THEN body ELSE '{}' END, '$.results') e
    WHERE e.key IS NOT NULL
    UNION ALL
    SELECT batch_id, attempt, 'error', e.key::INT,
        coalesce(nullif(e.value ->> '$.id', ''), nullif(e.value ->> '$.context.id[0]', '')),
        coalesce(nullif(e.value ->> '$.message', ''), 'unknown error')
    FROM replies, json_each(CASE WHEN readable THEN body ELSE '{}' END, '$.errors') e
    WHERE e.key IS NOT NULL
),
sent_items AS (
    SELECT batch_id, sent_at, (generate_subscripts(inputs, 1) - 1)::INT AS item_no,
        unnest(inputs, recursive := true)
    FROM sent_batches
),
reconciled AS (
    SELECT i.batch_id, i.sent_at, i.item_no, i.row_id,
        CASE WHEN r.broken THEN 'FAILED'
             WHEN i.is_last AND e.first_error IS NOT NULL THEN 'FAILED'
             WHEN i.is_last AND e.target_key IS NOT NULL THEN 'SUCCESS'
             ELSE 'UNACKNOWLEDGED' END AS outcome,
        left(CASE WHEN r.broken THEN coalesce(r.error, 'request failed')
                  WHEN i.is_last THEN e.first_error END, 1024) AS sync_error
    FROM (
        SELECT *, item_no = max(item_no) OVER (PARTITION BY batch_id, target_key) AS is_last
        FROM sent_items
    ) i
    LEFT JOIN (FROM replies QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)) r
        ON r.batch_id = i.batch_id
    LEFT JOIN (
        SELECT batch_id, attempt, target_key,
            arg_min(message, entry_no) FILTER (kind = 'error') AS first_error
        FROM entries GROUP BY ALL
    ) e ON e.batch_id = r.batch_id AND e.attempt = r.attempt AND e.target_key = i.target_key
),

-- Invoices and deals
tracked AS (SELECT DISTINCT * FROM invoice_state),
usable AS (
    SELECT id, any_value(status) AS status FROM invoice_snapshot
    WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT status) = 1
),
usable_polls AS (
    SELECT id, polled_at, any_value(status) AS status FROM invoice_polls
    WHERE id IS NOT NULL GROUP BY id, polled_at HAVING count(DISTINCT status) = 1
),
deals AS (
    SELECT target_id AS deal_id, job_key, pipeline, dealstage, status_code, won_stage,
        coalesce(locked_until, '-infinity') AS free_from
    FROM crm_records LEFT JOIN won_stages USING (pipeline) WHERE object_type = 'deals'
),
deal_of_key AS (
    SELECT job_key AS id, max(deal_id) AS found_id, count(*) AS hits
    FROM deals WHERE job_key <> '' GROUP BY job_key
),
transitions AS (
    SELECT id, last_known_status AS previous_status, status AS current_status,
        last_known_status || '_TO_' || status AS transition, target_id AS cached_id,
        coalesce(nullif(target_id, ''), found_id) AS deal_id
    FROM usable JOIN tracked USING (id) LEFT JOIN deal_of_key USING (id)
    WHERE (last_known_status, status) IN (('QO', 'WO'), ('WO', 'IN'))
),
decisions AS (
    SELECT *,
        CASE transition WHEN 'QO_TO_WO' THEN won_stage ELSE 'Install Completed' END AS wanted,
        CASE WHEN deal_id IS NULL THEN 'NO_TARGET'
             WHEN transition = 'QO_TO_WO' AND free_from IS NULL THEN 'READ_FAILED'
             WHEN wanted IS NULL THEN 'UNMAPPED'
             WHEN wanted = CASE transition WHEN 'QO_TO_WO' THEN dealstage ELSE status_code END THEN 'NOOP'
             ELSE 'SEND' END AS action,
        CASE action
            WHEN 'NO_TARGET' THEN 'No deal found for job_key=' || id
            WHEN 'READ_FAILED' THEN 'read failed'
            WHEN 'UNMAPPED' THEN 'Unknown pipeline ' || coalesce('''' || pipeline || '''', 'None')
                || ' for deal ' || deal_id || ' — no won stage mapping'
        END AS message,
        action = 'NOOP' OR (action = 'SEND' AND coalesce(free_from <= (FROM clock), false)) AS succeeds,
        CASE transition WHEN 'QO_TO_WO' THEN 'WON (QO→WO) - ' ELSE 'Install Completed - ' END
            || '2025-04-01T00:00:00Z' AS note
    FROM transitions LEFT JOIN deals USING (deal_id)
),
seeded_state AS (
    SELECT *, false AS seeded FROM tracked
    UNION ALL BY NAME
    SELECT id, status AS last_known_status, (FROM clock) AS first_seen_at,
        (FROM clock) AS last_updated_at, true AS seeded
    FROM usable ANTI JOIN tracked USING (id)
),
synced_state AS (
    SELECT * EXCLUDE (seeded) FROM seeded_state ANTI JOIN decisions USING (id)
    UNION ALL
    SELECT id, CASE WHEN succeeds THEN current_status ELSE previous_status END,
        first_seen_at, (FROM clock), coalesce(deal_id, target_id),
        CASE WHEN succeeds THEN 'SUCCESS' ELSE 'FAILED' END,
        CASE WHEN succeeds THEN NULL
             WHEN action = 'READ_FAILED' THEN 'read failed: no such record'
             ELSE left(coalesce(message, 'refused'), 1024) END,
        CASE WHEN succeeds THEN note END
    FROM tracked JOIN decisions USING (id)
)
