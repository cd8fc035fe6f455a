-- Per registered site: staged rows, first and last valid date, distinct valid dates.
SELECT s.site_id, s.site_code,
       count(h.site_id) AS rows,
       min(CAST(h.ts AS DATE)) AS first_date,
       max(CAST(h.ts AS DATE)) AS last_date,
       count(DISTINCT CAST(h.ts AS DATE)) AS days
FROM sites s
LEFT JOIN (SELECT site_id, CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS ts FROM hourly_obs) h ON h.site_id = s.site_id
GROUP BY s.site_id, s.site_code
