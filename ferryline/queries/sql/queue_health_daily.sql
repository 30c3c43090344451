SELECT change_date, object_type, count(*) AS changes,
    count(*) FILTER (sync_status = 'PENDING') AS pending,
    count(*) FILTER (sync_status = 'IN_PROGRESS') AS in_progress,
    count(*) FILTER (sync_status = 'SUCCESS') AS succeeded,
    count(*) FILTER (sync_status = 'FAILED') AS failed,
    count(*) - pending - in_progress - succeeded - failed AS other_status,
    count(*) FILTER (sync_status = 'FAILED' AND retry_count >= 5) AS exhausted,
    sum(retry_count)::BIGINT AS retries,
    avg(epoch_us(sync_succeeded_at) - epoch_us(last_changed_at))
        FILTER (sync_status = 'SUCCESS' AND sync_succeeded_at >= last_changed_at) / 1e6
        AS mean_latency_seconds
FROM changes GROUP BY change_date, object_type
