SELECT (SELECT count(*) FROM seeded_state WHERE seeded) AS seeded,
    (SELECT count(*) FROM seeded_state) AS state_rows,
    count(*) AS transitions_detected,
    count(*) FILTER (succeeds AND transition = 'QO_TO_WO') AS qo_to_wo,
    count(*) FILTER (succeeds AND transition = 'WO_TO_IN') AS wo_to_in,
    count(*) FILTER (succeeds) AS successes, count(*) FILTER (NOT succeeds) AS failures
FROM decisions
