-- needs: judged, flat_hourly, flat_daily
-- Per logged request: outcome of the extract, reason, attempts and rows ingested.
WITH hourly_counts AS (
    SELECT response_id, count(*) AS n FROM flat_hourly GROUP BY response_id
), daily_counts AS (
    SELECT response_id, count(*) AS n FROM flat_daily GROUP BY response_id
), marked AS (
    SELECT j.*, coalesce(h.n, 0) AS hourly_n, coalesce(d.n, 0) AS daily_n,
           status = 200 AND reason IS NULL AS accepted,
           row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS from_last
    FROM judged j
    LEFT JOIN hourly_counts h ON h.response_id = j.response_id
    LEFT JOIN daily_counts d ON d.response_id = j.response_id
), per_request AS (
    SELECT request_id, min(site_id) AS site_id, min(year) AS year, CAST(count(*) AS INTEGER) AS attempts,
           bool_or(accepted) AS any_accepted, bool_or(status = 200) AS any_200,
           arg_min(reason, attempt) FILTER (WHERE status = 200 AND reason IS NOT NULL) AS first_reason,
           max(attempt) AS last_attempt,
           bool_or(from_last = 1 AND status IS NOT NULL AND status <> 429) AS gave_up_status,
           sum(hourly_n) FILTER (WHERE accepted) AS hourly_rows,
           sum(daily_n) FILTER (WHERE accepted) AS daily_rows
    FROM marked GROUP BY request_id
)
SELECT request_id, site_id, year, attempts,
       CASE WHEN any_accepted THEN 'accepted'
            WHEN any_200 THEN 'rejected'
            WHEN last_attempt >= 5 OR gave_up_status THEN 'failed'
            ELSE 'stopped' END AS outcome,
       CASE WHEN NOT any_accepted AND any_200 THEN first_reason END AS reason,
       CAST(coalesce(hourly_rows, 0) AS BIGINT) AS hourly_rows,
       CAST(coalesce(daily_rows, 0) AS BIGINT) AS daily_rows
FROM per_request
