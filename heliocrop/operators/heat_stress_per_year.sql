-- needs: daily
-- Per site and year: days, heat-stress days and the hottest daily mean temperature.
SELECT site_id, year, count(*) AS days, CAST(sum(heat_stress) AS BIGINT) AS heat_stress_days,
       max(temperature_2m) AS max_daily_mean
FROM daily WHERE date IS NOT NULL
GROUP BY site_id, year
