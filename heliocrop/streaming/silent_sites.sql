-- Gaps of more than 48 hours after a row of a site, open ones included.
WITH reports AS (SELECT DISTINCT site_id, loaded_at FROM hourly_obs),
followed AS (
    SELECT site_id, loaded_at AS silent_since, loaded_at + INTERVAL 48 HOUR AS due_at,
           coalesce(lead(loaded_at) OVER (PARTITION BY site_id ORDER BY loaded_at), max(loaded_at) OVER ()) AS until
    FROM reports
)
SELECT site_id, silent_since, due_at FROM followed WHERE until > due_at
