SELECT id, status, polled_at AS seen_at
FROM (SELECT id, status, polled_at, 1 AS strength FROM usable_polls
      UNION ALL SELECT id, status, (FROM clock), 0 FROM usable)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, strength DESC) = 1
