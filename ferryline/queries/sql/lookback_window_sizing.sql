SELECT object_type, window_minutes, count(*) AS changes,
    count(*) FILTER (last_changed_at < poll_at - to_minutes(window_minutes)) AS missed,
    count(*) FILTER (last_changed_at >= poll_at + to_minutes(20 - window_minutes)) AS five_tries
FROM (SELECT *, unnest([5, 10, 15, 30, 60, 360, 1440]) AS window_minutes FROM arrivals)
GROUP BY ALL
