WITH results AS (
  SELECT c.namespace, c.update_id, d.device_id, d.status,
         rank() OVER (PARTITION BY c.namespace, c.update_id, d.device_id ORDER BY d.updated_at DESC) AS place
  FROM device_updates d JOIN campaigns c USING (campaign_id) WHERE d.status IN ('successful', 'failed')
), devices_of AS (
  SELECT namespace, update_id, device_id, bool_or(status = 'failed') AS failed FROM results WHERE place = 1 GROUP BY ALL
), shares AS (
  SELECT namespace, update_id, count(*) FILTER (NOT failed) AS successful, count(*) FILTER (failed) AS failed,
         count(*) FILTER (failed) / count(*)::DOUBLE AS failure_share
  FROM devices_of GROUP BY ALL
)
SELECT c.campaign_id, c.update_id, c.status AS old_status, s.successful, s.failed, s.failure_share
FROM campaigns c JOIN shares s USING (namespace, update_id)
WHERE c.status IN ('prepared', 'launched') AND s.successful + s.failed >= 50 AND s.failure_share > 0.25
  AND NOT EXISTS (SELECT 1 FROM campaign_cancels t WHERE t.campaign_id = c.campaign_id)
