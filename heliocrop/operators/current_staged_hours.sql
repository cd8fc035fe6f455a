-- One row per site and valid hour: the latest loaded version; versions loaded at
-- the same instant are ordered by their values (ascending, nulls first).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, time
        ORDER BY loaded_at DESC, temperature_2m ASC NULLS FIRST, relative_humidity_2m ASC NULLS FIRST, dew_point_2m ASC NULLS FIRST, precipitation_probability ASC NULLS FIRST, precipitation ASC NULLS FIRST, rain ASC NULLS FIRST, pressure_msl ASC NULLS FIRST, surface_pressure ASC NULLS FIRST, cloud_cover ASC NULLS FIRST, wind_speed_10m ASC NULLS FIRST, wind_direction_10m ASC NULLS FIRST, soil_temperature_6cm ASC NULLS FIRST, soil_temperature_18cm ASC NULLS FIRST, soil_moisture_0_to_1cm ASC NULLS FIRST, soil_moisture_3_to_9cm ASC NULLS FIRST, is_day ASC NULLS FIRST, sunshine_duration ASC NULLS FIRST, direct_radiation ASC NULLS FIRST, diffuse_radiation ASC NULLS FIRST, Time_Units ASC NULLS FIRST, temperature_2m_unit ASC NULLS FIRST, relative_humidity_2m_unit ASC NULLS FIRST, dew_point_2m_unit ASC NULLS FIRST, precipitation_probability_unit ASC NULLS FIRST, precipitation_unit ASC NULLS FIRST, rain_unit ASC NULLS FIRST, pressure_msl_unit ASC NULLS FIRST, surface_pressure_unit ASC NULLS FIRST, cloud_cover_unit ASC NULLS FIRST, wind_speed_10m_unit ASC NULLS FIRST, wind_direction_10m_unit ASC NULLS FIRST, soil_temperature_6cm_unit ASC NULLS FIRST, soil_temperature_18cm_unit ASC NULLS FIRST, soil_moisture_0_to_1cm_unit ASC NULLS FIRST, soil_moisture_3_to_9cm_unit ASC NULLS FIRST, is_day_unit ASC NULLS FIRST, sunshine_duration_unit ASC NULLS FIRST, direct_radiation_unit ASC NULLS FIRST, diffuse_radiation_unit ASC NULLS FIRST
    ) AS rn
    FROM hourly_obs
    WHERE (CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END) IS NOT NULL
) WHERE rn = 1
