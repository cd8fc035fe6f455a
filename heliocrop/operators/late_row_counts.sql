-- Per site: valid rows, rows loaded more than 72 hours after their hour, worst delay in hours.
WITH d AS (
    SELECT site_id,
           (epoch_us(loaded_at) - epoch_us(CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END)) / 3600000000.0 AS delay
    FROM hourly_obs
)
SELECT site_id, count(delay) AS rows,
       count(*) FILTER (WHERE delay > 72) AS late_rows,
       max(delay) AS max_delay_hours
FROM d
GROUP BY site_id
