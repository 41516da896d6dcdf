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
  SELECT r.root_id, coalesce(r.result_code, 'MISSING_ERROR_CODE') AS code
  FROM rows r JOIN newest n ON n.root_id = r.root_id AND n.device_id = r.device_id AND n.t = r.updated_at
  WHERE r.status = 'failed'
), retries AS (
  SELECT r.main_campaign_id AS root_id, coalesce(r.failure_code, 'MISSING_ERROR_CODE') AS code,
         bool_or(coalesce(r.status = 'finished', false)) AS any_finished
  FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
  GROUP BY 1, 2
)
SELECT lf.root_id AS campaign_id, lf.code AS failure_code, count(*)::BIGINT AS failed_count,
       CASE WHEN bool_or(rt.any_finished) THEN 'finished'
            WHEN count(rt.root_id) > 0 THEN 'launched' ELSE 'not_launched' END AS retry_status
FROM lf LEFT JOIN retries rt ON rt.root_id = lf.root_id AND rt.code = lf.code
GROUP BY lf.root_id, lf.code
