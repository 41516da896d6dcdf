WITH camp AS (
  SELECT c.campaign_id, c.namespace, c.auto_accept, u.external_id, u.source_type
  FROM campaigns c JOIN updates u ON u.update_id = c.update_id
  WHERE c.status = 'launched'
    AND NOT EXISTS (SELECT 1 FROM campaign_cancels k WHERE k.campaign_id = c.campaign_id)
    AND (c.auto_accept OR u.source_type <> 'external')
), w AS (
  SELECT d.campaign_id, d.device_id,
         (row_number() OVER (PARTITION BY d.campaign_id ORDER BY d.device_id) - 1) // 200 AS wave
  FROM device_updates d JOIN camp ON camp.campaign_id = d.campaign_id
  WHERE d.status = 'requested'
)
SELECT w.campaign_id, w.wave::BIGINT AS wave, camp.namespace,
       CASE WHEN camp.auto_accept THEN 'assign' ELSE 'dry_run' END AS kind, camp.external_id,
       list_sort(list(DISTINCT w.device_id)) AS devices, count(DISTINCT w.device_id)::BIGINT AS device_count
FROM w JOIN camp ON camp.campaign_id = w.campaign_id
GROUP BY w.campaign_id, w.wave, camp.namespace, camp.auto_accept, camp.external_id
