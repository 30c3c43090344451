SELECT to_timestamp(epoch_us(called_at) // 300000000 * 300) AS window_start, count(*) AS calls,
    count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status = 207) AS partly_ok,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    calls - ok - partly_ok - rate_limited - server_errors - timeouts AS other_replies,
    count(*) FILTER (attempt > 1) AS retries
FROM replies GROUP BY window_start
