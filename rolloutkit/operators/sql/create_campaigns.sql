WITH r AS (
  SELECT DISTINCT seq, request_id, namespace, body,
    json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.update') AS upd,
    lower(strip_accents(rtrim(json_extract_string(body, '$.name')))) AS k
  FROM api_requests
  WHERE method = 'POST' AND path = '/api/v2/campaigns' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.name') IS NOT NULL AND json_extract_string(body, '$.update') IS NOT NULL
    AND coalesce(json_type(body, '$.groups'), 'NULL') <> 'NULL' AND json_array_length(body, '$.groups') > 0
    AND NOT coalesce(list_bool_or(list_transform(json_extract_string(body, '$.metadata[*].type'),
        lambda t: coalesce(t NOT IN ('DESCRIPTION', 'ESTIMATED_INSTALLATION_DURATION', 'ESTIMATED_PREPARATION_DURATION'),
                      true))), false)
    AND NOT coalesce(list_bool_or(list_transform(json_extract_string(body, '$.metadata[*].value'),
        lambda v: strlen(v) > 65533)), false)
), aud AS (
  SELECT seq, count(DISTINCT m.device_id) AS devices
  FROM (SELECT seq, namespace, unnest(json_extract_string(body, '$.groups[*]')) AS group_id FROM r) g
  JOIN group_members m ON m.namespace = g.namespace AND m.group_id = g.group_id GROUP BY seq
), j AS (
  SELECT r.*, coalesce(a.devices, 0)::BIGINT AS devices,
    EXISTS (SELECT 1 FROM campaigns c WHERE c.namespace = r.namespace AND lower(strip_accents(rtrim(c.name))) = r.k) AS taken,
    EXISTS (SELECT 1 FROM updates u WHERE u.namespace = r.namespace AND u.update_id = r.upd) AS update_ok,
    coalesce(len(json_extract_string(body, '$.metadata[*].type'))
             <> len(list_distinct(json_extract_string(body, '$.metadata[*].type'))), false) AS meta_dup
  FROM r LEFT JOIN aud a ON a.seq = r.seq
), k AS (
  SELECT *, min(CASE WHEN devices > 0 AND NOT taken AND update_ok AND NOT meta_dup THEN seq END)
            OVER (PARTITION BY namespace, k) AS first_ok FROM j
)
SELECT seq,
  CASE WHEN devices = 0 THEN 'campaign_without_devices'
       WHEN taken OR seq > first_ok THEN 'campaign_already_exists'
       WHEN NOT update_ok THEN 'missing_update_source'
       WHEN meta_dup THEN 'campaign_metadata_already_exists' END AS error,
  devices
FROM k
