WITH r AS (
  SELECT DISTINCT seq, namespace, body FROM api_requests
  WHERE method = 'POST' AND path = '/api/v2/campaigns' AND json_valid(body) AND json_type(body) = 'OBJECT'
), g AS (
  SELECT seq, namespace, unnest(json_extract_string(body, '$.groups[*]')) AS group_id FROM r
)
SELECT DISTINCT g.seq, m.device_id
FROM g JOIN group_members m ON m.namespace = g.namespace AND m.group_id = g.group_id
