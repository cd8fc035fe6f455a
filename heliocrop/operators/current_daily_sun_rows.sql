-- One typed daily sun row per site and valid date: the latest loaded version
-- (ties ordered by sunrise, sunset and daylight duration, ascending, nulls first).
WITH typed AS (
    SELECT site_id,
           CAST(CASE WHEN length(time) = 10 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(time, '%Y-%m-%d') END AS DATE) AS date,
           sunrise, sunset, daylight_duration, loaded_at
    FROM daily_sun
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY loaded_at DESC,
               sunrise ASC NULLS FIRST, sunset ASC NULLS FIRST, daylight_duration ASC NULLS FIRST) AS rn
    FROM typed WHERE date IS NOT NULL
)
SELECT site_id, date,
       CASE WHEN length(sunrise) = 16 AND regexp_full_match(sunrise, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
            THEN try_strptime(sunrise, '%Y-%m-%dT%H:%M') END AS sunrise,
       CASE WHEN length(sunset) = 16 AND regexp_full_match(sunset, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
            THEN try_strptime(sunset, '%Y-%m-%dT%H:%M') END AS sunset,
       daylight_duration, loaded_at
FROM ranked WHERE rn = 1
