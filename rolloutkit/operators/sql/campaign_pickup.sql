SELECT c.campaign_id, 'resume' AS action, c.namespace, c.status
FROM campaigns c
WHERE c.status IN ('prepared', 'launched', 'finished')
  AND EXISTS (SELECT 1 FROM device_updates d WHERE d.campaign_id = c.campaign_id AND d.status = 'requested')
UNION ALL
SELECT c.campaign_id, 'start', c.namespace, c.status
FROM campaigns c JOIN device_updates d ON d.campaign_id = c.campaign_id
WHERE c.status = 'launched'
GROUP BY c.campaign_id, c.namespace, c.status
HAVING bool_and(d.status = 'requested')
UNION ALL
SELECT c.campaign_id, 'sweep', c.namespace, c.status
FROM campaign_cancels k JOIN campaigns c ON c.campaign_id = k.campaign_id
WHERE k.status IN ('pending', 'inprogress')
