SELECT s.status, count(c.campaign_id)::BIGINT AS campaigns
FROM (VALUES ('prepared'), ('launched'), ('finished'), ('cancelled')) s(status)
LEFT JOIN campaigns c ON c.status = s.status
GROUP BY s.status
