WITH active AS (
  SELECT campaign_id, min(update_id) AS update_id FROM campaigns WHERE status IN ('prepared', 'launched') GROUP BY 1
), o AS (
  SELECT DISTINCT d.device_id, d.campaign_id, a.update_id FROM device_updates d JOIN active a USING (campaign_id)
  WHERE d.status IN ('requested', 'scheduled', 'accepted')
)
SELECT x.campaign_id, y.campaign_id AS other_id, count(*) AS shared_devices,
  coalesce(any_value(x.update_id) = any_value(y.update_id), false) AS same_update
FROM o x JOIN o y ON x.device_id = y.device_id AND x.campaign_id < y.campaign_id GROUP BY 1, 2
