WITH q AS (
  SELECT k.campaign_id FROM campaign_cancels k JOIN campaigns c ON c.campaign_id = k.campaign_id
  WHERE k.status IN ('pending', 'inprogress')
)
SELECT d.campaign_id, d.device_id, d.status,
       ((row_number() OVER (PARTITION BY d.campaign_id ORDER BY d.device_id) - 1) // 200)::BIGINT AS batch
FROM device_updates d JOIN q ON q.campaign_id = d.campaign_id
WHERE d.status IN ('requested', 'scheduled', 'accepted')
