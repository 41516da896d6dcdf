WITH fam AS (
  SELECT campaign_id AS root_id, campaign_id FROM campaigns
  UNION ALL
  SELECT r.main_campaign_id, r.campaign_id FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
), rows AS (
  SELECT f.root_id, d.* FROM device_updates d JOIN fam f ON f.campaign_id = d.campaign_id
  WHERE d.status IN ('rejected', 'successful', 'cancelled', 'failed')
), newest AS (
  SELECT root_id, device_id, max(updated_at) AS t FROM rows GROUP BY root_id, device_id
)
SELECT r.root_id, coalesce(r.result_code, 'MISSING_ERROR_CODE') AS failure_code, r.updated_at::DATE AS day,
  count(*) AS failed, count(*) FILTER (r.updated_at IS NOT DISTINCT FROM n.t) AS remaining
FROM rows r JOIN newest n ON n.root_id = r.root_id AND n.device_id IS NOT DISTINCT FROM r.device_id
WHERE r.status = 'failed' GROUP BY ALL
