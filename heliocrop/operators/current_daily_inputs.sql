-- The measures that the daily table needs, one row per site and valid hour: the latest loaded
-- version; versions loaded at the same instant are ordered by these measures (ascending, nulls first).
SELECT site_id, time, loaded_at, temperature_2m, relative_humidity_2m, precipitation, sunshine_duration, direct_radiation, diffuse_radiation, soil_temperature_6cm, wind_speed_10m
FROM hourly_obs
WHERE length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
  AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
QUALIFY row_number() OVER (
        PARTITION BY site_id, time
        ORDER BY loaded_at DESC,
                 temperature_2m ASC NULLS FIRST,
                 relative_humidity_2m ASC NULLS FIRST,
                 precipitation ASC NULLS FIRST,
                 sunshine_duration ASC NULLS FIRST,
                 direct_radiation ASC NULLS FIRST,
                 diffuse_radiation ASC NULLS FIRST,
                 soil_temperature_6cm ASC NULLS FIRST,
                 wind_speed_10m ASC NULLS FIRST
    ) = 1
