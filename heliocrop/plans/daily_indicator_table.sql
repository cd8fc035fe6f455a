-- Daily indicator table per site, in DuckDB SQL, over the hourly staging table.
WITH parsed AS (
    SELECT
        site_id,
        CAST(CASE WHEN length(time) = 16
                   AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS DATE) AS date,
        temperature_2m, relative_humidity_2m, precipitation, sunshine_duration,
        direct_radiation, diffuse_radiation, soil_temperature_6cm, wind_speed_10m
    FROM hourly_obs
),
rolled AS (
    SELECT
        site_id, date,
        avg(temperature_2m) AS temperature_2m,
        max(temperature_2m) AS max_temperature,
        min(temperature_2m) AS min_temperature,
        avg(relative_humidity_2m) AS relative_humidity_2m,
        sum(precipitation) / 10.0 AS precipitation,
        sum(sunshine_duration) AS sunshine_duration,
        sum(direct_radiation) * 864e-4 AS direct_radiation,
        sum(diffuse_radiation) * 864e-4 AS diffuse_radiation,
        avg(soil_temperature_6cm) AS soil_temperature_6cm,
        avg(wind_speed_10m) AS wind_speed_10m
    FROM parsed
    GROUP BY site_id, date
),
featured AS (
    SELECT
        *,
        CASE WHEN (max_temperature + min_temperature) / 2 - 10 < 0 THEN 0.0
             ELSE (max_temperature + min_temperature) / 2 - 10 END AS GDD,
        CAST(CASE WHEN temperature_2m > 35 THEN 1 ELSE 0 END AS INTEGER) AS heat_stress,
        min(soil_temperature_6cm) OVER (PARTITION BY site_id) AS soil_min,
        max(soil_temperature_6cm) OVER (PARTITION BY site_id) AS soil_max,
        min(precipitation) OVER (PARTITION BY site_id) AS precip_min,
        max(precipitation) OVER (PARTITION BY site_id) AS precip_max
    FROM rolled
)
SELECT
    site_id, date, temperature_2m, max_temperature, min_temperature, relative_humidity_2m,
    precipitation, sunshine_duration, direct_radiation, diffuse_radiation,
    soil_temperature_6cm, wind_speed_10m, GDD, heat_stress,
    (soil_temperature_6cm - soil_min)
        / CASE WHEN soil_min IS NOT DISTINCT FROM soil_max THEN 1.0 ELSE soil_max - soil_min END
        AS soil_moisture_index,
    (precipitation - precip_min)
        / CASE WHEN precip_min IS NOT DISTINCT FROM precip_max THEN 1.0 ELSE precip_max - precip_min END
        AS drought_index,
    direct_radiation + diffuse_radiation AS total_solar_radiation,
    CASE WHEN sunshine_duration > 0 THEN (direct_radiation + diffuse_radiation) / sunshine_duration
         ELSE 0.0 END AS radiation_efficiency,
    CAST(month(date) AS VARCHAR) AS month,
    strftime(date, '%Y') AS year
FROM featured
