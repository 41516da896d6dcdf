WITH n AS (
  SELECT d.campaign_id, d.status,
    (row_number() OVER (PARTITION BY d.campaign_id ORDER BY d.device_id, d.status) - 1) // 200 AS wave
  FROM device_updates d
  WHERE d.campaign_id IN (SELECT campaign_id FROM campaigns WHERE status = 'launched')
)
SELECT campaign_id, wave, count(*) AS devices,
  count(*) FILTER (status = 'requested') AS requested, count(*) FILTER (status = 'scheduled') AS scheduled,
  count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'rejected') AS rejected,
  count(*) FILTER (status = 'cancelled') AS cancelled, count(*) FILTER (status = 'successful') AS successful,
  count(*) FILTER (status = 'failed') AS failed,
  count(*) FILTER (status IN ('rejected', 'cancelled', 'successful', 'failed')) / count(*) AS finished_share
FROM n GROUP BY campaign_id, wave
