SELECT m.campaign_id, m.type, m.value FROM campaign_metadata m
WHERE m.campaign_id IN (SELECT campaign_id FROM campaigns)
