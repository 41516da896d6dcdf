WITH r AS (
  SELECT DISTINCT seq, request_id, namespace, regexp_extract(path, '^/api/v2/campaigns/([^/]+)/launch$', 1) AS cid
  FROM api_requests WHERE method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/launch$')
), j AS (
  SELECT r.*, c.campaign_id IS NOT NULL AS found, c.status
  FROM r LEFT JOIN campaigns c ON c.campaign_id = r.cid AND c.namespace = r.namespace
), k AS (
  SELECT *, min(CASE WHEN found AND status = 'prepared' THEN seq END) OVER (PARTITION BY cid) AS first_ok FROM j
)
SELECT seq, cid AS campaign_id,
  CASE WHEN NOT found THEN 'missing_campaign'
       WHEN status IS DISTINCT FROM 'prepared' OR seq > first_ok THEN 'campaign_already_launched' END AS error
FROM k
