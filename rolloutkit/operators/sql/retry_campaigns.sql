SELECT r.main_campaign_id, r.campaign_id, r.failure_code, r.status
FROM campaigns r JOIN campaigns m ON m.campaign_id = r.main_campaign_id
