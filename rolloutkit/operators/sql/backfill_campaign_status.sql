SELECT c.campaign_id,
       CASE WHEN EXISTS (SELECT 1 FROM device_updates d WHERE d.campaign_id = c.campaign_id
                         AND d.status IN ('requested', 'scheduled', 'accepted')) THEN 'launched' ELSE 'finished' END AS status
FROM campaigns c WHERE c.status IS NULL
