WITH p AS (
  SELECT DISTINCT regexp_extract(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$', 1) AS campaign_id,
                  regexp_extract(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$', 2) AS device_id
  FROM api_requests WHERE method = 'DELETE' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$')
)
SELECT p.campaign_id, p.device_id, d.status
FROM p LEFT JOIN device_updates d ON d.campaign_id = p.campaign_id AND d.device_id = p.device_id
