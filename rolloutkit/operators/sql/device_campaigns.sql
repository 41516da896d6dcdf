SELECT d.device_id, d.campaign_id, d.status AS device_status, c.name, m.type AS metadata_type, m.value AS metadata_value
FROM device_updates d JOIN campaigns c ON c.campaign_id = d.campaign_id
LEFT JOIN campaign_metadata m ON m.campaign_id = c.campaign_id
