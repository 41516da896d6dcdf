SELECT c.campaign_id, c.status AS old_status, 'finished' AS status
FROM campaigns c
WHERE coalesce(c.status, '') NOT IN ('cancelled', 'finished')
  AND NOT EXISTS (SELECT 1 FROM device_updates d WHERE d.campaign_id = c.campaign_id
                  AND d.status IN ('requested', 'scheduled', 'accepted'))
