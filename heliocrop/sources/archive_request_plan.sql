-- One archive request per site and year in the site's range, with the request URL.
WITH vars AS (
    SELECT string_agg(variable, ',' ORDER BY position) FILTER (WHERE section = 'hourly') AS hourly,
           string_agg(variable, ',' ORDER BY position) FILTER (WHERE section = 'daily') AS daily
    FROM weather_variables
), years AS (
    SELECT site_id, latitude, longitude, timezone, CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS year
    FROM sites WHERE first_year <= last_year
)
SELECT site_id, year,
       printf('%04d-01-01', year) AS start_date,
       printf('%04d-12-31', year) AS end_date,
       'https://archive.invalid/v1/archive?latitude=' || printf('%.4f', latitude)
           || '&longitude=' || printf('%.4f', longitude)
           || '&start_date=' || printf('%04d-01-01', year) || '&end_date=' || printf('%04d-12-31', year)
           || '&hourly=' || vars.hourly || '&daily=' || vars.daily
           || '&timezone=' || replace(replace(timezone, '/', '%2F'), '+', '%2B') AS url
FROM years, vars
