SELECT k.campaign_id, c.namespace, k.status AS task_status
FROM campaign_cancels k JOIN campaigns c ON c.campaign_id = k.campaign_id
WHERE k.status IN ('pending', 'inprogress')
