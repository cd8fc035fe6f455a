-- needs: daily
-- Per site and calendar month: days and mean daily total radiation, efficiency and sunshine.
SELECT site_id, month, count(*) AS days,
       avg(total_solar_radiation) AS mean_total_solar_radiation,
       avg(radiation_efficiency) AS mean_radiation_efficiency,
       avg(sunshine_duration) AS mean_sunshine_duration
FROM daily WHERE date IS NOT NULL
GROUP BY site_id, month
