-- Per site and unbroken run of planned days without 24 staged hours: the repair request.
-- Input "staged_days": hours staged per site and date.
WITH vars AS (
    SELECT string_agg(variable, ',' ORDER BY position) FILTER (WHERE section = 'hourly') AS hourly,
           string_agg(variable, ',' ORDER BY position) FILTER (WHERE section = 'daily') AS daily
    FROM weather_variables
), planned AS (
    SELECT site_id, CAST(unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS date
    FROM sites WHERE first_year <= last_year
), missing AS (
    SELECT p.site_id, p.date, coalesce(d.hours, 0) AS hours,
           p.date - CAST(row_number() OVER (PARTITION BY p.site_id ORDER BY p.date) AS INTEGER) AS run
    FROM planned p LEFT JOIN staged_days d ON p.site_id = d.site_id AND p.date = d.date
    WHERE coalesce(d.hours, 0) < 24
), runs AS (
    SELECT site_id, CAST(min(date) AS VARCHAR) AS start_date, CAST(max(date) AS VARCHAR) AS end_date,
           CAST(count(*) AS INTEGER) AS days, CAST(sum(24 - hours) AS BIGINT) AS missing_hours
    FROM missing GROUP BY site_id, run
)
SELECT site_id, start_date, end_date, days, missing_hours,
       'https://archive.invalid/v1/archive?latitude=' || printf('%.4f', latitude)
           || '&longitude=' || printf('%.4f', longitude)
           || '&start_date=' || start_date || '&end_date=' || end_date
           || '&hourly=' || vars.hourly || '&daily=' || vars.daily
           || '&timezone=' || replace(replace(timezone, '/', '%2F'), '+', '%2B') AS url
FROM runs JOIN sites USING (site_id), vars
