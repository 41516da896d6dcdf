WITH RECURSIVE ids AS (
  SELECT device_id, previous_id AS used_id FROM device_moves
  UNION
  SELECT i.device_id, m.previous_id FROM ids i JOIN device_moves m ON m.device_id = i.used_id
)
SELECT i.device_id, d.device_id AS used_id, d.campaign_id,
  (SELECT min(c.namespace) FROM campaigns c WHERE c.campaign_id = d.campaign_id) AS namespace, d.status, d.updated_at
FROM device_updates d JOIN ids i ON i.used_id = d.device_id WHERE i.device_id != i.used_id
UNION ALL
SELECT d.device_id, d.device_id, d.campaign_id,
  (SELECT min(c.namespace) FROM campaigns c WHERE c.campaign_id = d.campaign_id), d.status, d.updated_at
FROM device_updates d
