WITH r AS (
  SELECT DISTINCT seq, request_id, namespace, regexp_extract(path, '^/api/v2/campaigns/([^/]+)/cancel$', 1) AS cid
  FROM api_requests WHERE method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/cancel$')
), j AS (
  SELECT r.*, c.campaign_id IS NOT NULL AS found,
         EXISTS (SELECT 1 FROM campaign_cancels k WHERE k.campaign_id = r.cid) AS has_task
  FROM r LEFT JOIN campaigns c ON c.campaign_id = r.cid AND c.namespace = r.namespace
), k AS (
  SELECT *, min(CASE WHEN found AND NOT has_task THEN seq END) OVER (PARTITION BY cid) AS first_ok FROM j
)
SELECT seq, cid AS campaign_id,
  CASE WHEN NOT found THEN 'missing_campaign'
       WHEN has_task OR seq > first_ok THEN 'campaign_already_cancelled' END AS error
FROM k
