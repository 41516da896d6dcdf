SELECT c.campaign_id, c.namespace, count(*)::BIGINT AS devices
FROM campaigns c JOIN device_updates d ON d.campaign_id = c.campaign_id
WHERE c.status = 'launched'
GROUP BY c.campaign_id, c.namespace
HAVING bool_and(d.status = 'requested')
