SELECT c.campaign_id,
       (coalesce(c.status, '') <> 'cancelled' AND coalesce(o.n, 0) = 0) AS is_finished,
       coalesce(o.n, 0)::BIGINT AS open_devices
FROM campaigns c LEFT JOIN (
  SELECT campaign_id, count(*) FILTER (WHERE status IN ('requested', 'scheduled', 'accepted')) AS n
  FROM device_updates GROUP BY campaign_id
) o ON o.campaign_id = c.campaign_id
