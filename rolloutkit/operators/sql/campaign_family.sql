SELECT campaign_id AS root_id, campaign_id, false AS is_retry FROM campaigns
UNION ALL
SELECT r.main_campaign_id, r.campaign_id, true
FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
