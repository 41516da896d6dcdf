WITH fam AS (
  SELECT campaign_id AS root_id, campaign_id FROM campaigns
  UNION ALL
  SELECT r.main_campaign_id, r.campaign_id FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
), rows AS (
  SELECT f.root_id, d.* FROM device_updates d JOIN fam f ON f.campaign_id = d.campaign_id
  WHERE d.status IN ('rejected', 'successful', 'cancelled', 'failed')
), newest AS (
  SELECT root_id, device_id, max(updated_at) AS t FROM rows GROUP BY root_id, device_id
), lf AS (
  SELECT r.* FROM rows r JOIN newest n ON n.root_id = r.root_id AND n.device_id = r.device_id AND n.t = r.updated_at
  WHERE r.status = 'failed' AND r.result_code IS NOT NULL
)
SELECT DISTINCT lf.root_id AS campaign_id, lf.result_code AS failure_code,
       coalesce(dv.oem_id, 'Device not found') AS oem_id, coalesce(lf.result_description, '') AS description
FROM lf JOIN campaigns c ON c.campaign_id = lf.root_id
LEFT JOIN devices dv ON dv.namespace = c.namespace AND dv.device_id = lf.device_id
