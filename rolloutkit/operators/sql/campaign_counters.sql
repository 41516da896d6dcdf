SELECT campaign_id,
       count(*)::BIGINT AS processed,
       count(*) FILTER (WHERE status <> 'rejected')::BIGINT AS affected,
       count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status IN ('successful', 'failed'))::BIGINT AS finished
FROM device_updates GROUP BY campaign_id
