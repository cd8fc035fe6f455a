-- needs: daily
-- Per site: bounds and ranges behind the soil, daily drought and seasonal drought indices.
WITH seasons AS (
    SELECT site_id, year, sum(precipitation) AS precipitation
    FROM daily WHERE month(date) BETWEEN 6 AND 11 GROUP BY site_id, year
), d AS (
    SELECT site_id, min(soil_temperature_6cm) AS soil_min, max(soil_temperature_6cm) AS soil_max,
           min(precipitation) AS precip_min, max(precipitation) AS precip_max
    FROM daily GROUP BY site_id
), s AS (
    SELECT site_id, min(precipitation) AS season_precip_min, max(precipitation) AS season_precip_max
    FROM seasons GROUP BY site_id
)
SELECT d.site_id, soil_min, soil_max,
       CASE WHEN soil_min IS NOT DISTINCT FROM soil_max THEN 1.0 ELSE soil_max - soil_min END AS soil_range,
       precip_min, precip_max,
       CASE WHEN precip_min IS NOT DISTINCT FROM precip_max THEN 1.0 ELSE precip_max - precip_min END AS precip_range,
       season_precip_min, season_precip_max,
       CASE WHEN season_precip_min IS NOT DISTINCT FROM season_precip_max THEN 1.0
            ELSE season_precip_max - season_precip_min END AS season_precip_range
FROM d LEFT JOIN s ON s.site_id = d.site_id
