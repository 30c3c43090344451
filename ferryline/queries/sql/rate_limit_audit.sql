SELECT to_timestamp(micros // 60000000 * 60) AS minute_start, count(*) AS calls,
    max(in_last_minute) AS peak_load, count(*) FILTER (in_last_minute > 100) AS over_budget,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM (
    SELECT *, count(*) OVER (ORDER BY micros RANGE 59999999 PRECEDING) AS in_last_minute
    FROM (SELECT epoch_us(called_at) AS micros, http_status FROM replies
          UNION ALL SELECT epoch_us(called_at), http_status FROM deal_replies)
)
GROUP BY ALL
