-- needs: daily
-- Daily mean temperature against the site's mean for the calendar month.
SELECT site_id, date, month, temperature_2m,
       avg(temperature_2m) OVER (PARTITION BY site_id, month) AS month_mean_temperature,
       temperature_2m - avg(temperature_2m) OVER (PARTITION BY site_id, month) AS anomaly
FROM daily WHERE date IS NOT NULL
