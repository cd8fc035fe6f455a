-- Per site and hourly variable: sorted distinct non-null unit labels and null-label rows.
WITH labels AS (
    SELECT site_id,
           unnest(['time', 'temperature_2m', 'relative_humidity_2m', 'dew_point_2m',
                   'precipitation_probability', 'precipitation', 'rain', 'pressure_msl',
                   'surface_pressure', 'cloud_cover', 'wind_speed_10m', 'wind_direction_10m',
                   'soil_temperature_6cm', 'soil_temperature_18cm', 'soil_moisture_0_to_1cm',
                   'soil_moisture_3_to_9cm', 'is_day', 'sunshine_duration', 'direct_radiation',
                   'diffuse_radiation']) AS variable,
           unnest([Time_Units, temperature_2m_unit, relative_humidity_2m_unit, dew_point_2m_unit,
                   precipitation_probability_unit, precipitation_unit, rain_unit, pressure_msl_unit,
                   surface_pressure_unit, cloud_cover_unit, wind_speed_10m_unit, wind_direction_10m_unit,
                   soil_temperature_6cm_unit, soil_temperature_18cm_unit, soil_moisture_0_to_1cm_unit,
                   soil_moisture_3_to_9cm_unit, is_day_unit, sunshine_duration_unit,
                   direct_radiation_unit, diffuse_radiation_unit]) AS label
    FROM hourly_obs
)
SELECT site_id, variable,
       coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))), []) AS labels,
       count(*) FILTER (WHERE label IS NULL) AS null_rows
FROM labels
GROUP BY site_id, variable
