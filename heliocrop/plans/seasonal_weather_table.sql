-- needs: daily
-- June to November totals per site and year, with variability and drought index
-- across the site's seasons, over the daily indicator table (CTE "daily").
WITH totals AS (
    SELECT site_id, year,
           sum(GDD) AS GDD, sum(precipitation) AS precipitation,
           sum(sunshine_duration) AS sunshine_duration, sum(direct_radiation) AS direct_radiation,
           sum(diffuse_radiation) AS diffuse_radiation
    FROM daily
    WHERE month(date) BETWEEN 6 AND 11
    GROUP BY site_id, year
),
stats AS (
    SELECT *,
           avg(precipitation) OVER (PARTITION BY site_id) AS p_mean,
           stddev_samp(precipitation) OVER (PARTITION BY site_id) AS p_std,
           min(precipitation) OVER (PARTITION BY site_id) AS p_min,
           max(precipitation) OVER (PARTITION BY site_id) AS p_max
    FROM totals
)
SELECT site_id, year, GDD, precipitation, sunshine_duration, direct_radiation, diffuse_radiation,
       CASE WHEN p_mean > 0 THEN p_std / p_mean ELSE 0.0 END AS rainfall_variability,
       (precipitation - p_min)
           / CASE WHEN p_min IS NOT DISTINCT FROM p_max THEN 1.0 ELSE p_max - p_min END AS drought_index
FROM stats
