WITH r AS (
  SELECT DISTINCT seq, request_id, namespace, json_extract_string(body, '$.updateSource.id') AS external_id
  FROM api_requests
  WHERE method = 'POST' AND path = '/api/v2/updates' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.updateSource.id') IS NOT NULL
    AND json_extract_string(body, '$.updateSource.sourceType') IN ('external', 'multi_target')
    AND json_extract_string(body, '$.name') IS NOT NULL
), h AS (
  SELECT namespace, external_id, min(update_id) AS holder FROM updates GROUP BY 1, 2
), j AS (
  SELECT r.*, h.holder, min(seq) OVER (PARTITION BY r.namespace, r.external_id) AS first_seq
  FROM r LEFT JOIN h ON h.namespace = r.namespace AND h.external_id = r.external_id
)
SELECT seq, namespace, external_id,
  CASE WHEN holder IS NULL AND seq = first_seq THEN 'created' ELSE 'update_already_exists' END AS status
FROM j
