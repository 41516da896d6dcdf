SELECT c.campaign_id, c.namespace, c.status, count(*)::BIGINT AS requested_devices
FROM campaigns c JOIN device_updates d ON d.campaign_id = c.campaign_id AND d.status = 'requested'
WHERE c.status IN ('prepared', 'launched', 'finished')
GROUP BY c.campaign_id, c.namespace, c.status
