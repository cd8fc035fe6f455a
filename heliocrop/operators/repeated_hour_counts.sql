-- Per site: distinct valid hours, hours held by several rows, surplus rows, and
-- hours whose rows differ in any measure (null equal to null, unequal to a value).
WITH hours AS (
    SELECT site_id, time, count(*) AS n,
           count(DISTINCT ROW(temperature_2m, relative_humidity_2m, dew_point_2m, precipitation_probability, precipitation, rain, pressure_msl, surface_pressure, cloud_cover, wind_speed_10m, wind_direction_10m, soil_temperature_6cm, soil_temperature_18cm, soil_moisture_0_to_1cm, soil_moisture_3_to_9cm, is_day, sunshine_duration, direct_radiation, diffuse_radiation)) AS versions
    FROM hourly_obs
    WHERE (CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END) IS NOT NULL
    GROUP BY site_id, time
)
SELECT s.site_id,
       coalesce(count(h.time), 0) AS hours,
       coalesce(count(*) FILTER (WHERE h.n >= 2), 0) AS duplicated_hours,
       coalesce(sum(h.n - 1), 0) AS extra_rows,
       coalesce(count(*) FILTER (WHERE h.versions > 1), 0) AS conflicting_hours
FROM (SELECT DISTINCT site_id FROM hourly_obs) s
LEFT JOIN hours h ON h.site_id = s.site_id
GROUP BY s.site_id
