SELECT c.namespace, d.update_id, d.status, count(DISTINCT d.device_id)::BIGINT AS devices
FROM device_updates d JOIN campaigns c ON c.campaign_id = d.campaign_id
GROUP BY c.namespace, d.update_id, d.status
