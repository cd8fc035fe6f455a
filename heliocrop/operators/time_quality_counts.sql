-- Per site: all rows, rows with a valid time, null time, and non-null junk time.
SELECT site_id,
       count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END) IS NOT NULL) AS valid_rows,
       count(*) FILTER (WHERE time IS NULL) AS null_rows,
       count(*) FILTER (WHERE time IS NOT NULL AND (CASE WHEN length(time) = 16 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END) IS NULL) AS junk_rows
FROM hourly_obs
GROUP BY site_id
