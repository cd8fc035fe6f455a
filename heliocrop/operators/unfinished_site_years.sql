-- needs: judged
-- Planned site-years with no accepted body: attempts so far and the latest try.
WITH plan AS (
    SELECT site_id, CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS year
    FROM sites WHERE first_year <= last_year
), tried AS (
    SELECT site_id, year, count(*) AS attempts,
           bool_or(status = 200 AND reason IS NULL) AS done,
           arg_max(status, (fetched_at, response_id)) AS last_status_any,
           max(fetched_at) AS last_fetched_at
    FROM judged GROUP BY site_id, year
), latest AS (
    SELECT site_id, year, status AS last_status FROM (
        SELECT site_id, year, status,
               row_number() OVER (PARTITION BY site_id, year ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM judged
    ) WHERE rn = 1
)
SELECT p.site_id, p.year, coalesce(t.attempts, 0) AS attempts, l.last_status, t.last_fetched_at
FROM plan p
LEFT JOIN tried t ON t.site_id = p.site_id AND t.year = p.year
LEFT JOIN latest l ON l.site_id = p.site_id AND l.year = p.year
WHERE t.done IS NULL OR NOT t.done
