WITH lost AS (
  SELECT * FROM device_updates d
  WHERE d.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices r WHERE r.device_id = d.device_id)
), gone AS (
  SELECT * FROM lost WHERE status IN ('requested', 'scheduled')
), still_open AS (
  SELECT campaign_id FROM device_updates d WHERE status = 'accepted'
  UNION
  SELECT campaign_id FROM device_updates d WHERE status IN ('requested', 'scheduled')
    AND (d.device_id IS NULL OR EXISTS (SELECT 1 FROM devices r WHERE r.device_id = d.device_id))
), after AS (
  SELECT campaign_id, min(CASE WHEN coalesce(status, '') = 'cancelled'
    OR EXISTS (SELECT 1 FROM still_open s WHERE s.campaign_id = c.campaign_id) THEN status ELSE 'finished' END) AS status
  FROM campaigns c GROUP BY campaign_id
)
SELECT g.campaign_id, g.device_id, g.status AS old_status, a.status AS campaign_status
FROM gone g LEFT JOIN after a ON a.campaign_id = g.campaign_id
