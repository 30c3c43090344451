WITH seen AS (
    SELECT id, polled_at, any_value(status) AS status
    FROM (SELECT id, status, polled_at FROM invoice_polls
          UNION ALL SELECT id, status, (FROM clock) FROM invoice_snapshot)
    WHERE id IS NOT NULL GROUP BY id, polled_at HAVING count(DISTINCT status) = 1
),
runs AS (
    SELECT id, status, min(polled_at) AS valid_from, count(*) AS observations
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at)
                    - row_number() OVER (PARTITION BY id, status ORDER BY polled_at) AS run FROM seen)
    GROUP BY id, status, run
)
SELECT id, valid_from, lead(valid_from) OVER w AS valid_to, status,
    lag(status) OVER w AS previous_status, observations
FROM runs WINDOW w AS (PARTITION BY id ORDER BY valid_from)
