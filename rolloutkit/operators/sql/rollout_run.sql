WITH camp AS (
  SELECT c.campaign_id, c.namespace, c.auto_accept, u.external_id, u.source_type,
         EXISTS (SELECT 1 FROM campaign_cancels k WHERE k.campaign_id = c.campaign_id) AS has_task
  FROM campaigns c JOIN updates u ON u.update_id = c.update_id
  WHERE c.status = 'launched'
), w AS (
  SELECT d.campaign_id, d.device_id,
         (row_number() OVER (PARTITION BY d.campaign_id ORDER BY d.device_id) - 1) // 200 AS wave
  FROM device_updates d JOIN camp ON camp.campaign_id = d.campaign_id
  WHERE d.status = 'requested'
), fails AS (
  SELECT campaign_id, wave, min(message) AS message FROM director_replies WHERE kind = 'assign_failed' GROUP BY 1, 2
), aff AS (
  SELECT DISTINCT namespace, external_id, device_id FROM director_replies WHERE kind = 'affected'
), o AS (
  SELECT w.campaign_id, w.device_id, w.wave,
    CASE WHEN camp.has_task THEN 'requested'
         WHEN NOT camp.auto_accept AND camp.source_type = 'external' THEN 'scheduled'
         WHEN f.message IS NOT NULL THEN 'failed'
         WHEN camp.auto_accept THEN CASE WHEN a.device_id IS NOT NULL THEN 'accepted' ELSE 'rejected' END
         ELSE CASE WHEN a.device_id IS NOT NULL THEN 'scheduled' ELSE 'rejected' END END AS status
  FROM w JOIN camp ON camp.campaign_id = w.campaign_id
  LEFT JOIN fails f ON f.campaign_id = w.campaign_id AND f.wave = w.wave
  LEFT JOIN aff a ON a.namespace = camp.namespace AND a.external_id = camp.external_id AND a.device_id = w.device_id
)
SELECT campaign_id, device_id, wave::BIGINT AS wave, status,
       CASE WHEN status = 'failed' THEN 'ASSIGN_UPDATE_FAILED' END AS result_code
FROM o
