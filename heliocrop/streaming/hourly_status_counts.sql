-- Responses per one-hour window of fetch time (UTC) and status; null status is its own group.
SELECT CAST(date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       status, count(*) AS responses
FROM archive_responses
GROUP BY ALL
