WITH r AS (SELECT DISTINCT * FROM api_requests),
x AS (
  SELECT *,
    CASE
      WHEN method = 'POST' AND regexp_matches(path, '^/api/v2/updates$') THEN 'create_update'
      WHEN method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns$') THEN 'create_campaign'
      WHEN method = 'PUT' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)$') THEN 'edit_campaign'
      WHEN method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/launch$') THEN 'launch'
      WHEN method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/cancel$') THEN 'cancel'
      WHEN method = 'POST' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/retry-failed$') THEN 'retry'
      WHEN method = 'DELETE' AND regexp_matches(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$') THEN 'cancel_device'
      ELSE 'unknown_route' END AS route,
    CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb
  FROM r
), x2 AS (
  SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS is_obj FROM x
), y AS (
  SELECT *,
    CASE
      WHEN route = 'unknown_route' THEN 'unknown_route'
      WHEN route IN ('create_update', 'create_campaign', 'edit_campaign', 'retry') AND NOT is_obj THEN 'bad_json'
      WHEN route = 'create_update' AND (json_extract_string(jb, '$.updateSource.id') IS NULL
            OR json_extract_string(jb, '$.updateSource.sourceType') IS NULL
            OR json_extract_string(jb, '$.name') IS NULL) THEN 'missing_field'
      WHEN route = 'create_campaign' AND (json_extract_string(jb, '$.name') IS NULL
            OR json_extract_string(jb, '$.update') IS NULL
            OR coalesce(json_type(jb, '$.groups'), 'NULL') = 'NULL') THEN 'missing_field'
      WHEN route = 'edit_campaign' AND json_extract_string(jb, '$.name') IS NULL THEN 'missing_field'
      WHEN route = 'retry' AND json_extract_string(jb, '$.failureCode') IS NULL THEN 'missing_field'
      WHEN route = 'create_update' AND json_extract_string(jb, '$.updateSource.sourceType')
            NOT IN ('external', 'multi_target') THEN 'unknown_enum'
      WHEN route IN ('create_campaign', 'edit_campaign') AND coalesce(list_bool_or(list_transform(
            json_extract_string(jb, '$.metadata[*].type'),
            lambda t: coalesce(t NOT IN ('DESCRIPTION', 'ESTIMATED_INSTALLATION_DURATION', 'ESTIMATED_PREPARATION_DURATION'),
                          true))), false) THEN 'unknown_enum'
      WHEN route = 'create_campaign' AND json_array_length(jb, '$.groups') = 0 THEN 'empty_groups'
      WHEN route IN ('create_campaign', 'edit_campaign') AND coalesce(list_bool_or(list_transform(
            json_extract_string(jb, '$.metadata[*].value'), lambda v: strlen(v) > 65533)), false) THEN 'metadata_too_long'
    END AS reason
  FROM x2
)
SELECT seq, request_id, namespace, route,
  CASE WHEN route IN ('edit_campaign', 'launch', 'cancel', 'retry', 'cancel_device')
       THEN regexp_extract(path, '^/api/v2/campaigns/([^/]+)(/.*)?$', 1) END AS campaign_id,
  CASE WHEN route = 'cancel_device' THEN regexp_extract(path, '^/api/v2/campaigns/([^/]+)/devices/([^/]+)$', 2) END AS device_id,
  reason IS NULL AS valid, reason
FROM y
