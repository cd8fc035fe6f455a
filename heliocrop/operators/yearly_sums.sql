-- needs: daily
-- Calendar-year day counts and sums of converted daily values per site.
SELECT site_id, year, count(*) AS days,
       sum(GDD) AS GDD, sum(precipitation) AS precipitation,
       sum(sunshine_duration) AS sunshine_duration, sum(direct_radiation) AS direct_radiation,
       sum(diffuse_radiation) AS diffuse_radiation
FROM daily WHERE date IS NOT NULL
GROUP BY site_id, year
