SELECT d.campaign_id, d.device_id, d.status AS old_status, 'cancelled' AS status
FROM device_updates d
JOIN campaign_cancels k ON k.campaign_id = d.campaign_id AND k.status IN ('pending', 'inprogress')
JOIN campaigns c ON c.campaign_id = d.campaign_id
WHERE d.status = 'requested'
   OR (d.status IN ('scheduled', 'accepted') AND EXISTS (
         SELECT 1 FROM director_replies r WHERE r.kind = 'cancel_confirmed' AND r.namespace = c.namespace
         AND r.device_id = d.device_id))
   OR (d.status = 'scheduled' AND NOT c.auto_accept)
