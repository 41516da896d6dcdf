WITH r AS (
  SELECT DISTINCT seq, request_id, namespace, body, regexp_extract(path, '^/api/v2/campaigns/([^/]+)$', 1) AS cid
  FROM api_requests
  WHERE method = 'PUT' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)$')
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.name') IS NOT NULL
    AND NOT coalesce(list_bool_or(list_transform(json_extract_string(body, '$.metadata[*].type'),
        lambda t: coalesce(t NOT IN ('DESCRIPTION', 'ESTIMATED_INSTALLATION_DURATION', 'ESTIMATED_PREPARATION_DURATION'),
                      true))), false)
    AND NOT coalesce(list_bool_or(list_transform(json_extract_string(body, '$.metadata[*].value'),
        lambda v: strlen(v) > 65533)), false)
)
SELECT r.seq, r.cid AS campaign_id,
  CASE WHEN c.campaign_id IS NULL THEN 'missing_campaign'
       WHEN EXISTS (SELECT 1 FROM campaigns o WHERE o.namespace = r.namespace AND o.campaign_id <> r.cid
                    AND lower(strip_accents(rtrim(o.name))) = lower(strip_accents(rtrim(json_extract_string(r.body, '$.name')))))
         THEN 'campaign_already_exists'
       WHEN len(json_extract_string(r.body, '$.metadata[*].type'))
            <> len(list_distinct(json_extract_string(r.body, '$.metadata[*].type')))
         THEN 'campaign_metadata_already_exists' END AS error
FROM r LEFT JOIN campaigns c ON c.campaign_id = r.cid AND c.namespace = r.namespace
