WITH failures AS (
  SELECT *, coalesce(regexp_replace(trim(regexp_extract(result_description, '(?:^|\n)[ \t\r]*([^ \t\r\n][^\n]*)', 1), E' \t\r'),
                                    '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g'), '') AS message
  FROM device_updates WHERE status = 'failed'
)
SELECT update_id, message, count(*) AS failures, count(DISTINCT device_id) AS devices,
       count(DISTINCT result_code) + max((result_code IS NULL)::BIGINT) AS codes,
       min(updated_at) AS first_at, max(updated_at) AS last_at
FROM failures GROUP BY update_id, message
