SELECT c.update_id, c.campaign_id, c.namespace, c.status
FROM campaigns c WHERE c.update_id IN (SELECT update_id FROM updates)
