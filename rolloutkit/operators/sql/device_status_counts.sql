SELECT campaign_id, status, count(*)::BIGINT AS devices FROM device_updates GROUP BY campaign_id, status
