-- Every staged hourly row with its wall-clock timestamp and date; junk times give null.
SELECT site_id, time,
       CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS observed_at,
       CAST(CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS DATE) AS date,
       temperature_2m, relative_humidity_2m, precipitation, sunshine_duration,
       direct_radiation, diffuse_radiation, soil_temperature_6cm, wind_speed_10m, loaded_at
FROM hourly_obs
