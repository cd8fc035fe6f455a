-- needs: judged
-- One typed row per position of hourly.time of every accepted body.
WITH accepted AS (
    SELECT site_id, request_id, response_id, payload_year AS year,
           CAST(json_extract(j, '$.hourly.time') AS VARCHAR[]) AS a_time,
           TRY_CAST(json_extract(j, '$.hourly.temperature_2m') AS DOUBLE[]) AS a_temperature_2m,
           TRY_CAST(json_extract(j, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS a_relative_humidity_2m,
           TRY_CAST(json_extract(j, '$.hourly.dew_point_2m') AS DOUBLE[]) AS a_dew_point_2m,
           TRY_CAST(json_extract(j, '$.hourly.precipitation_probability') AS DOUBLE[]) AS a_precipitation_probability,
           TRY_CAST(json_extract(j, '$.hourly.precipitation') AS DOUBLE[]) AS a_precipitation,
           TRY_CAST(json_extract(j, '$.hourly.rain') AS DOUBLE[]) AS a_rain,
           TRY_CAST(json_extract(j, '$.hourly.pressure_msl') AS DOUBLE[]) AS a_pressure_msl,
           TRY_CAST(json_extract(j, '$.hourly.surface_pressure') AS DOUBLE[]) AS a_surface_pressure,
           TRY_CAST(json_extract(j, '$.hourly.cloud_cover') AS DOUBLE[]) AS a_cloud_cover,
           TRY_CAST(json_extract(j, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS a_wind_speed_10m,
           TRY_CAST(json_extract(j, '$.hourly.wind_direction_10m') AS DOUBLE[]) AS a_wind_direction_10m,
           TRY_CAST(json_extract(j, '$.hourly.soil_temperature_6cm') AS DOUBLE[]) AS a_soil_temperature_6cm,
           TRY_CAST(json_extract(j, '$.hourly.soil_temperature_18cm') AS DOUBLE[]) AS a_soil_temperature_18cm,
           TRY_CAST(json_extract(j, '$.hourly.soil_moisture_0_to_1cm') AS DOUBLE[]) AS a_soil_moisture_0_to_1cm,
           TRY_CAST(json_extract(j, '$.hourly.soil_moisture_3_to_9cm') AS DOUBLE[]) AS a_soil_moisture_3_to_9cm,
           TRY_CAST(json_extract(j, '$.hourly.is_day') AS DOUBLE[]) AS a_is_day,
           TRY_CAST(json_extract(j, '$.hourly.sunshine_duration') AS DOUBLE[]) AS a_sunshine_duration,
           TRY_CAST(json_extract(j, '$.hourly.direct_radiation') AS DOUBLE[]) AS a_direct_radiation,
           TRY_CAST(json_extract(j, '$.hourly.diffuse_radiation') AS DOUBLE[]) AS a_diffuse_radiation,
           json_extract_string(j, '$.hourly_units.time') AS Time_Units,
           json_extract_string(j, '$.hourly_units.temperature_2m') AS temperature_2m_unit,
           json_extract_string(j, '$.hourly_units.relative_humidity_2m') AS relative_humidity_2m_unit,
           json_extract_string(j, '$.hourly_units.dew_point_2m') AS dew_point_2m_unit,
           json_extract_string(j, '$.hourly_units.precipitation_probability') AS precipitation_probability_unit,
           json_extract_string(j, '$.hourly_units.precipitation') AS precipitation_unit,
           json_extract_string(j, '$.hourly_units.rain') AS rain_unit,
           json_extract_string(j, '$.hourly_units.pressure_msl') AS pressure_msl_unit,
           json_extract_string(j, '$.hourly_units.surface_pressure') AS surface_pressure_unit,
           json_extract_string(j, '$.hourly_units.cloud_cover') AS cloud_cover_unit,
           json_extract_string(j, '$.hourly_units.wind_speed_10m') AS wind_speed_10m_unit,
           json_extract_string(j, '$.hourly_units.wind_direction_10m') AS wind_direction_10m_unit,
           json_extract_string(j, '$.hourly_units.soil_temperature_6cm') AS soil_temperature_6cm_unit,
           json_extract_string(j, '$.hourly_units.soil_temperature_18cm') AS soil_temperature_18cm_unit,
           json_extract_string(j, '$.hourly_units.soil_moisture_0_to_1cm') AS soil_moisture_0_to_1cm_unit,
           json_extract_string(j, '$.hourly_units.soil_moisture_3_to_9cm') AS soil_moisture_3_to_9cm_unit,
           json_extract_string(j, '$.hourly_units.is_day') AS is_day_unit,
           json_extract_string(j, '$.hourly_units.sunshine_duration') AS sunshine_duration_unit,
           json_extract_string(j, '$.hourly_units.direct_radiation') AS direct_radiation_unit,
           json_extract_string(j, '$.hourly_units.diffuse_radiation') AS diffuse_radiation_unit
    FROM judged WHERE status = 200 AND reason IS NULL
)
SELECT site_id, request_id, response_id, year, CAST(i AS INTEGER) AS position, a_time[i] AS time,
       a_temperature_2m[i] AS temperature_2m,
       CAST(trunc(a_relative_humidity_2m[i]) AS BIGINT) AS relative_humidity_2m,
       a_dew_point_2m[i] AS dew_point_2m,
       a_precipitation_probability[i] AS precipitation_probability,
       a_precipitation[i] AS precipitation,
       a_rain[i] AS rain,
       a_pressure_msl[i] AS pressure_msl,
       a_surface_pressure[i] AS surface_pressure,
       CAST(trunc(a_cloud_cover[i]) AS BIGINT) AS cloud_cover,
       a_wind_speed_10m[i] AS wind_speed_10m,
       CAST(trunc(a_wind_direction_10m[i]) AS BIGINT) AS wind_direction_10m,
       a_soil_temperature_6cm[i] AS soil_temperature_6cm,
       a_soil_temperature_18cm[i] AS soil_temperature_18cm,
       a_soil_moisture_0_to_1cm[i] AS soil_moisture_0_to_1cm,
       a_soil_moisture_3_to_9cm[i] AS soil_moisture_3_to_9cm,
       CAST(trunc(a_is_day[i]) AS BIGINT) AS is_day,
       a_sunshine_duration[i] AS sunshine_duration,
       a_direct_radiation[i] AS direct_radiation,
       a_diffuse_radiation[i] AS diffuse_radiation,
       Time_Units, temperature_2m_unit, relative_humidity_2m_unit, dew_point_2m_unit, precipitation_probability_unit, precipitation_unit, rain_unit, pressure_msl_unit, surface_pressure_unit, cloud_cover_unit, wind_speed_10m_unit, wind_direction_10m_unit, soil_temperature_6cm_unit, soil_temperature_18cm_unit, soil_moisture_0_to_1cm_unit, soil_moisture_3_to_9cm_unit, is_day_unit, sunshine_duration_unit, direct_radiation_unit, diffuse_radiation_unit
FROM accepted, LATERAL (SELECT unnest(range(1, CAST(len(a_time) AS BIGINT) + 1)) AS i)
