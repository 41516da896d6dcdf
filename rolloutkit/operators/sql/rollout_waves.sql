WITH n AS (
  SELECT d.campaign_id, d.device_id,
         (row_number() OVER (PARTITION BY d.campaign_id ORDER BY d.device_id) - 1) // 200 AS wave
  FROM device_updates d JOIN campaigns c ON c.campaign_id = d.campaign_id
  WHERE c.status = 'launched' AND d.status = 'requested'
)
SELECT campaign_id, device_id, wave::BIGINT AS wave,
       (SELECT max(updated_at) FROM campaigns) + to_seconds(wave * 10) AS earliest_start
FROM n
