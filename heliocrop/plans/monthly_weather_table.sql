-- needs: daily
-- Monthly sums per site, year and month over the daily indicator table (CTE "daily").
SELECT site_id, year, month,
       sum(GDD) AS GDD, sum(precipitation) AS precipitation,
       sum(sunshine_duration) AS sunshine_duration, sum(direct_radiation) AS direct_radiation
FROM daily
GROUP BY site_id, year, month
