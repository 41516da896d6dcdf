WITH l AS (
  SELECT DISTINCT namespace, regexp_extract(path, '^/api/v2/campaigns/([^/]+)(/.*)?$', 1) AS campaign_id
  FROM api_requests WHERE regexp_matches(path, '^/api/v2/campaigns/([^/]+)(/.*)?$')
)
SELECT l.namespace, l.campaign_id, c.campaign_id IS NOT NULL AS found, c.name, c.status, c.main_campaign_id,
       CASE WHEN c.campaign_id IS NULL THEN 'missing_campaign' END AS error
FROM l LEFT JOIN campaigns c ON c.campaign_id = l.campaign_id AND c.namespace = l.namespace
