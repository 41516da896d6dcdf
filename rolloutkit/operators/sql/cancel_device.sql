WITH r AS (
  SELECT DISTINCT seq, request_id, namespace,
    regexp_extract(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$', 1) AS cid,
    regexp_extract(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$', 2) AS did
  FROM api_requests WHERE method = 'DELETE' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$')
), j AS (
  SELECT r.*, c.campaign_id IS NOT NULL AS found, c.auto_accept, d.status AS row_status
  FROM r LEFT JOIN campaigns c ON c.campaign_id = r.cid AND c.namespace = r.namespace
  LEFT JOIN device_updates d ON d.campaign_id = r.cid AND d.device_id = r.did
), e AS (
  SELECT *, CASE WHEN NOT found THEN 'missing_campaign'
                 WHEN auto_accept THEN 'campaign_does_not_require_approval'
                 WHEN row_status IS NULL THEN 'device_not_scheduled' END AS error
  FROM j
), k AS (
  SELECT *, count(*) FILTER (WHERE error IS NULL) OVER (PARTITION BY cid, did ORDER BY seq) AS nth FROM e
)
SELECT seq, cid AS campaign_id, did AS device_id,
  CASE WHEN error IS NULL THEN CASE WHEN nth = 1 THEN row_status ELSE 'cancelled' END END AS old_status, error
FROM k
