SELECT d.campaign_id, CAST(timezone('UTC', d.updated_at) AS DATE) AS day,
  count(*) FILTER (WHERE d.status = 'rejected')::BIGINT AS rejected,
  count(*) FILTER (WHERE d.status = 'successful')::BIGINT AS successful,
  count(*) FILTER (WHERE d.status = 'cancelled')::BIGINT AS cancelled,
  count(*) FILTER (WHERE d.status = 'failed')::BIGINT AS failed
FROM device_updates d
WHERE d.status IN ('rejected', 'successful', 'cancelled', 'failed')
  AND d.campaign_id IN (SELECT campaign_id FROM campaigns)
GROUP BY 1, 2
