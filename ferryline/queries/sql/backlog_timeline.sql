WITH spans AS (
    SELECT object_type, last_changed_at AS opens,
        CASE WHEN sync_status = 'SUCCESS' THEN greatest(sync_succeeded_at, last_changed_at) END AS closes
    FROM changes WHERE sync_status <> 'SUCCESS' OR sync_succeeded_at IS NOT NULL
),
polls AS (
    SELECT object_type, to_timestamp(epoch((FROM clock)) - 300 * unnest(range(8066))) AS poll_at
    FROM (SELECT DISTINCT object_type FROM spans)
),
totals AS (
    SELECT p.object_type, poll_at, coalesce(o.n, 0) AS opens, coalesce(c.n, 0) AS closes
    FROM polls p
    ASOF LEFT JOIN (
        SELECT DISTINCT object_type, opens, count(*) OVER (PARTITION BY object_type ORDER BY opens) AS n
        FROM spans
    ) o ON p.object_type = o.object_type AND poll_at >= o.opens
    ASOF LEFT JOIN (
        SELECT DISTINCT object_type, closes, count(*) OVER (PARTITION BY object_type ORDER BY closes) AS n
        FROM spans WHERE closes IS NOT NULL
    ) c ON p.object_type = c.object_type AND poll_at >= c.closes
)
SELECT object_type, poll_at, opens - lag(opens) OVER w AS opened,
    closes - lag(closes) OVER w AS closed, opens - closes AS backlog
FROM totals WINDOW w AS (PARTITION BY object_type ORDER BY poll_at)
QUALIFY opened IS NOT NULL
