-- Per site and calendar year: rows and distinct valid hours against the hours of the year.
WITH valid AS (
    SELECT site_id, CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS ts FROM hourly_obs WHERE (CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END) IS NOT NULL
), per_year AS (
    SELECT site_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS rows, count(DISTINCT ts) AS hours
    FROM valid GROUP BY ALL
)
SELECT site_id, year, rows, hours,
       CAST(24 * (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS BIGINT) AS calendar_hours,
       CAST(24 * (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) - hours AS BIGINT) AS missing_hours,
       hours = 24 * (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS complete
FROM per_year
