-- Ten raw daily aggregates per site and calendar date, before unit conversion.
SELECT site_id, CAST(CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS DATE) AS date,
       avg(temperature_2m) AS temperature_2m,
       max(temperature_2m) AS max_temperature,
       min(temperature_2m) AS min_temperature,
       avg(relative_humidity_2m) AS relative_humidity_2m,
       sum(precipitation) AS precipitation,
       sum(sunshine_duration) AS sunshine_duration,
       sum(direct_radiation) AS direct_radiation,
       sum(diffuse_radiation) AS diffuse_radiation,
       avg(soil_temperature_6cm) AS soil_temperature_6cm,
       avg(wind_speed_10m) AS wind_speed_10m
FROM hourly_obs
GROUP BY ALL
