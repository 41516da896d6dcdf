WITH RECURSIVE serials AS (
  SELECT device_id, translate(trim(oem_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS serial FROM devices
), links AS (
  SELECT device_id AS a, previous_id AS b FROM device_moves
  UNION SELECT previous_id, device_id FROM device_moves
  UNION SELECT x.device_id, y.device_id FROM serials x JOIN serials y USING (serial) WHERE serial <> ''
), ids AS (
  SELECT device_id FROM devices UNION SELECT device_id FROM device_moves UNION SELECT previous_id FROM device_moves
), reach AS (
  SELECT device_id, device_id AS other FROM ids WHERE device_id IS NOT NULL
  UNION
  SELECT r.device_id, l.b FROM reach r JOIN links l ON l.a = r.other WHERE l.b IS NOT NULL
)
SELECT r.device_id, min(r.other) AS vehicle_id, count(*) AS ids, count(d.device_id) AS registered
FROM reach r LEFT JOIN (SELECT DISTINCT device_id FROM devices) d ON d.device_id = r.other
GROUP BY r.device_id
