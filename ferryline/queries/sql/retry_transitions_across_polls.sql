SELECT id AS entity_id, transition, coalesce(min(poll) FILTER (ok) + 1, 12)::INT AS tries,
    min(poll_at) FILTER (ok) AS synced_at
FROM (
    SELECT *, action = 'NOOP' OR (action = 'SEND' AND free_from <= poll_at) AS ok
    FROM (SELECT *, (FROM clock) + to_minutes(5 * poll) AS poll_at
          FROM (SELECT *, unnest(range(12)) AS poll FROM decisions))
)
GROUP BY id, transition
