SELECT campaign_id, device_id, status, updated_at FROM device_updates
WHERE status IN ('requested', 'scheduled', 'accepted', 'rejected', 'cancelled', 'successful', 'failed')
