-- Per site and year: valid hours archived, staged (latest version), in both, and differing.
-- Inputs: "archived" (the hourly archive rows) and "current_hours" (one staged row per hour).
WITH a AS (SELECT * FROM archived WHERE length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY site_id, time ORDER BY temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, dew_point_2m DESC NULLS LAST, precipitation_probability DESC NULLS LAST, precipitation DESC NULLS LAST, rain DESC NULLS LAST, pressure_msl DESC NULLS LAST, surface_pressure DESC NULLS LAST, cloud_cover DESC NULLS LAST, wind_speed_10m DESC NULLS LAST, wind_direction_10m DESC NULLS LAST, soil_temperature_6cm DESC NULLS LAST, soil_temperature_18cm DESC NULLS LAST, soil_moisture_0_to_1cm DESC NULLS LAST, soil_moisture_3_to_9cm DESC NULLS LAST, is_day DESC NULLS LAST, sunshine_duration DESC NULLS LAST, direct_radiation DESC NULLS LAST, diffuse_radiation DESC NULLS LAST) = 1),
     s AS (SELECT * FROM current_hours WHERE length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL)
SELECT coalesce(a.site_id, s.site_id) AS site_id,
       substr(coalesce(a.time, s.time), 1, 4) AS year,
       count(a.time) AS archived_hours,
       count(s.time) AS staged_hours,
       count(*) FILTER (WHERE a.time IS NOT NULL AND s.time IS NOT NULL) AS both_hours,
       count(*) FILTER (WHERE a.time IS NOT NULL AND s.time IS NOT NULL AND (a.temperature_2m IS DISTINCT FROM s.temperature_2m OR a.relative_humidity_2m IS DISTINCT FROM s.relative_humidity_2m OR a.dew_point_2m IS DISTINCT FROM s.dew_point_2m OR a.precipitation_probability IS DISTINCT FROM s.precipitation_probability OR a.precipitation IS DISTINCT FROM s.precipitation OR a.rain IS DISTINCT FROM s.rain OR a.pressure_msl IS DISTINCT FROM s.pressure_msl OR a.surface_pressure IS DISTINCT FROM s.surface_pressure OR a.cloud_cover IS DISTINCT FROM s.cloud_cover OR a.wind_speed_10m IS DISTINCT FROM s.wind_speed_10m OR a.wind_direction_10m IS DISTINCT FROM s.wind_direction_10m OR a.soil_temperature_6cm IS DISTINCT FROM s.soil_temperature_6cm OR a.soil_temperature_18cm IS DISTINCT FROM s.soil_temperature_18cm OR a.soil_moisture_0_to_1cm IS DISTINCT FROM s.soil_moisture_0_to_1cm OR a.soil_moisture_3_to_9cm IS DISTINCT FROM s.soil_moisture_3_to_9cm OR a.is_day IS DISTINCT FROM s.is_day OR a.sunshine_duration IS DISTINCT FROM s.sunshine_duration OR a.direct_radiation IS DISTINCT FROM s.direct_radiation OR a.diffuse_radiation IS DISTINCT FROM s.diffuse_radiation)) AS differing_hours
FROM a FULL OUTER JOIN s ON a.site_id = s.site_id AND a.time = s.time
GROUP BY ALL
