SELECT c.campaign_id, k.campaign_id IS NOT NULL AS is_cancelled, k.status AS task_status
FROM campaigns c LEFT JOIN campaign_cancels k ON k.campaign_id = c.campaign_id
