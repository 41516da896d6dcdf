WITH named AS (
  SELECT namespace, external_id, device_id FROM director_replies WHERE kind = 'affected'
  UNION SELECT namespace, external_id, device_id FROM device_offers
), ranked AS (
  SELECT update_id, device_id, status,
         row_number() OVER (PARTITION BY update_id, device_id ORDER BY updated_at DESC, status) AS place
  FROM device_updates
)
SELECT u.update_id, n.device_id, r.status AS last_status
FROM named n JOIN updates u USING (namespace, external_id)
LEFT JOIN ranked r ON r.update_id = u.update_id AND r.device_id = n.device_id AND r.place = 1
WHERE EXISTS (SELECT 1 FROM devices d WHERE d.device_id = n.device_id AND d.namespace = n.namespace)
  AND NOT EXISTS (SELECT 1 FROM device_updates x WHERE x.update_id = u.update_id AND x.device_id = n.device_id
                  AND x.status IN ('requested', 'scheduled', 'accepted', 'successful'))
