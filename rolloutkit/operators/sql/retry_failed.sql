WITH r AS (
  SELECT DISTINCT seq, request_id, namespace,
    regexp_extract(path, '^/api/v2/campaigns/([^/]+)/retry-failed$', 1) AS cid,
    json_extract_string(body, '$.failureCode') AS code
  FROM api_requests
  WHERE method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/retry-failed$')
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.failureCode') IS NOT NULL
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
  SELECT r.root_id, r.result_code AS code, count(DISTINCT r.device_id) AS devices
  FROM rows r JOIN newest n ON n.root_id = r.root_id AND n.device_id = r.device_id AND n.t = r.updated_at
  WHERE r.status = 'failed' AND r.result_code IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT r.*, c.campaign_id IS NOT NULL AS found, coalesce(lf.devices, 0)::BIGINT AS devices,
    EXISTS (SELECT 1 FROM campaigns x WHERE x.namespace = r.namespace
            AND lower(strip_accents(rtrim(x.name)))
              = lower(strip_accents(rtrim('retryCampaignWith-mainCampaign-' || r.cid || '-failureCode-' || r.code)))) AS name_taken
  FROM r LEFT JOIN campaigns c ON c.campaign_id = r.cid AND c.namespace = r.namespace
  LEFT JOIN lf ON lf.root_id = r.cid AND lf.code = r.code
), k AS (
  SELECT *, min(CASE WHEN found AND devices > 0 AND NOT name_taken THEN seq END)
            OVER (PARTITION BY namespace, cid, lower(strip_accents(rtrim(code)))) AS first_ok FROM j
)
SELECT seq, cid AS campaign_id,
  CASE WHEN NOT found THEN 'missing_campaign' WHEN devices = 0 THEN 'missing_failed_devices'
       WHEN name_taken OR seq > first_ok THEN 'campaign_already_exists' END AS error,
  devices
FROM k
