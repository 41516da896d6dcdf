WITH f AS (
  SELECT c.namespace, c.campaign_id, c.created_at, count(*)::BIGINT AS failed_rows
  FROM campaigns c JOIN device_updates d ON d.campaign_id = c.campaign_id AND d.status = 'failed'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY created_at DESC, campaign_id ASC)::BIGINT AS position,
         count(*) OVER (PARTITION BY namespace)::BIGINT AS total
  FROM f
)
SELECT namespace, position, campaign_id, failed_rows, total FROM r WHERE position <= 50
