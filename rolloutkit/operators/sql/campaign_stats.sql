WITH cnt AS (
  SELECT campaign_id, count(*) AS processed,
         count(*) FILTER (WHERE status = 'rejected') AS rejected,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'successful') AS successful,
         count(*) FILTER (WHERE status = 'failed') AS failed
  FROM device_updates GROUP BY campaign_id
), rsum AS (
  SELECT r.main_campaign_id AS root_id, sum(c.rejected) AS r_rejected, sum(c.cancelled) AS r_cancelled
  FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
  JOIN cnt c ON c.campaign_id = r.campaign_id GROUP BY 1
), fam AS (
  SELECT campaign_id AS root_id, campaign_id FROM campaigns
  UNION ALL
  SELECT r.main_campaign_id, r.campaign_id FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
), rows AS (
  SELECT f.root_id, d.* FROM device_updates d JOIN fam f ON f.campaign_id = d.campaign_id
  WHERE d.status IN ('rejected', 'successful', 'cancelled', 'failed')
), newest AS (
  SELECT root_id, device_id, max(updated_at) AS t FROM rows GROUP BY root_id, device_id
), lf AS (
  SELECT r.root_id, count(*) AS failed
  FROM rows r JOIN newest n ON n.root_id = r.root_id AND n.device_id = r.device_id AND n.t = r.updated_at
  WHERE r.status = 'failed' GROUP BY r.root_id
)
SELECT c.campaign_id, c.status,
  coalesce(n.processed, 0)::BIGINT AS processed,
  (coalesce(n.processed, 0) - coalesce(n.rejected, 0) - coalesce(s.r_rejected, 0))::BIGINT AS affected,
  (coalesce(n.cancelled, 0) + coalesce(s.r_cancelled, 0))::BIGINT AS cancelled,
  (coalesce(n.successful, 0) + coalesce(n.failed, 0) - coalesce(s.r_rejected, 0) - coalesce(s.r_cancelled, 0))::BIGINT AS finished,
  coalesce(lf.failed, 0)::BIGINT AS failed,
  (coalesce(n.successful, 0) + coalesce(n.failed, 0) - coalesce(s.r_rejected, 0) - coalesce(s.r_cancelled, 0)
   - coalesce(lf.failed, 0))::BIGINT AS successful
FROM campaigns c
LEFT JOIN cnt n ON n.campaign_id = c.campaign_id
LEFT JOIN rsum s ON s.root_id = c.campaign_id
LEFT JOIN lf ON lf.root_id = c.campaign_id
