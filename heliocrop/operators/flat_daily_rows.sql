-- needs: judged
-- One row per position of the daily arrays of every accepted body.
WITH accepted AS (
    SELECT site_id, request_id, response_id, payload_year AS year,
           CAST(json_extract(j, '$.daily.time') AS VARCHAR[]) AS a_time,
           CAST(json_extract(j, '$.daily.sunrise') AS VARCHAR[]) AS a_sunrise,
           CAST(json_extract(j, '$.daily.sunset') AS VARCHAR[]) AS a_sunset,
           TRY_CAST(json_extract(j, '$.daily.daylight_duration') AS DOUBLE[]) AS a_daylight,
           json_extract_string(j, '$.daily_units.time') AS Time_Units,
           json_extract_string(j, '$.daily_units.sunrise') AS sunrise_unit,
           json_extract_string(j, '$.daily_units.sunset') AS sunset_unit,
           json_extract_string(j, '$.daily_units.daylight_duration') AS daylight_duration_unit
    FROM judged WHERE status = 200 AND reason IS NULL
), sized AS (
    SELECT *, greatest(len(a_time), len(a_sunrise), len(a_sunset), len(a_daylight)) AS n FROM accepted
)
SELECT site_id, request_id, response_id, year, CAST(i AS INTEGER) AS position,
       a_time[i] AS time, a_sunrise[i] AS sunrise, a_sunset[i] AS sunset, a_daylight[i] AS daylight_duration,
       Time_Units, sunrise_unit, sunset_unit, daylight_duration_unit
FROM sized, LATERAL (SELECT unnest(range(1, CAST(n AS BIGINT) + 1)) AS i)
WHERE n > 0
