WITH r AS (
  SELECT DISTINCT namespace, json_extract_string(body, '$.update') AS ref
  FROM api_requests
  WHERE method = 'POST' AND path = '/api/v2/campaigns' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.update') IS NOT NULL
), e AS (
  SELECT namespace, external_id, min(update_id) AS update_id FROM updates GROUP BY 1, 2
)
SELECT r.namespace, r.ref,
  CASE WHEN EXISTS (SELECT 1 FROM updates u WHERE u.update_id = r.ref) THEN r.ref ELSE e.update_id END AS update_id,
  CASE WHEN EXISTS (SELECT 1 FROM updates u WHERE u.update_id = r.ref) THEN 'update_id'
       WHEN e.update_id IS NOT NULL THEN 'external_id' END AS matched_by,
  CASE WHEN NOT EXISTS (SELECT 1 FROM updates u WHERE u.update_id = r.ref) AND e.update_id IS NULL
       THEN 'missing_update' END AS error
FROM r LEFT JOIN e ON e.namespace = r.namespace AND e.external_id = r.ref
