-- needs: daily, monthly
-- Per site and calendar month: years observed and mean monthly GDD and rainfall.
SELECT site_id, month, count(*) AS years, avg(GDD) AS mean_GDD, avg(precipitation) AS mean_precipitation
FROM monthly WHERE month IS NOT NULL
GROUP BY site_id, month
