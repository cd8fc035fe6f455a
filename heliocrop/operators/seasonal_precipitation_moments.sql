-- needs: daily
-- Per site: seasons, mean and sample deviation of seasonal precipitation, variability.
WITH seasons AS (
    SELECT site_id, year, sum(precipitation) AS precipitation
    FROM daily WHERE month(date) BETWEEN 6 AND 11 GROUP BY site_id, year
)
SELECT site_id, count(*) AS seasons, avg(precipitation) AS precip_mean,
       stddev_samp(precipitation) AS precip_stddev,
       CASE WHEN avg(precipitation) > 0 THEN stddev_samp(precipitation) / avg(precipitation) ELSE 0.0 END
           AS rainfall_variability
FROM seasons GROUP BY site_id
