-- needs: daily
-- Per site and year: days, days with a minimum temperature below 0 and the coldest minimum.
SELECT site_id, year, count(*) AS days, count(*) FILTER (WHERE min_temperature < 0) AS frost_days,
       min(min_temperature) AS coldest_temperature
FROM daily WHERE date IS NOT NULL
GROUP BY site_id, year
