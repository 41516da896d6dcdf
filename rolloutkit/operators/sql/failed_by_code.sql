SELECT campaign_id, result_code, device_id FROM device_updates WHERE status = 'failed' AND result_code IS NOT NULL
