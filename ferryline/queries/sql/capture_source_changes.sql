WITH versions AS (
    SELECT is_new, c_custkey, any_value(c_name) AS title, sum(o_totalprice::DECIMAL(28, 2)) AS turnover,
        last(o_orderpriority ORDER BY o_orderdate NULLS FIRST, o_orderkey) AS tier
    FROM customer JOIN (SELECT *, unnest([false, true]) AS is_new FROM orders) ON o_custkey = c_custkey
    WHERE o_orderstatus = 'F' AND (is_new OR o_orderdate < TIMESTAMP '2001-01-01')
    GROUP BY is_new, c_custkey
)
SELECT n.c_custkey::VARCHAR AS target_id, CASE WHEN o.c_custkey IS NULL THEN 'NEW' ELSE 'CHANGED' END AS kind,
    nullif(n.title, o.title) AS src_title, nullif(n.turnover, o.turnover)::DOUBLE AS src_turnover,
    nullif(n.tier, o.tier) AS src_tier
FROM (FROM versions WHERE is_new) n LEFT JOIN (FROM versions WHERE NOT is_new) o ON n.c_custkey = o.c_custkey
WHERE src_title IS NOT NULL OR src_turnover IS NOT NULL OR src_tier IS NOT NULL
