-- Per logged request: attempts, status of the last attempt, result and required retry waits.
WITH waits AS (
    SELECT *,
           CASE WHEN status = 429 AND regexp_full_match(coalesce(retry_after, ''), '[0-9]+')
                THEN greatest(TRY_CAST(retry_after AS BIGINT), CAST(20 * pow(2, attempt - 1) AS BIGINT))
                ELSE CAST(20 * pow(2, attempt - 1) AS BIGINT) END AS wait,
           max(attempt) OVER (PARTITION BY request_id) AS last_attempt,
           row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS from_last
    FROM archive_responses
)
SELECT request_id, min(site_id) AS site_id, min(year) AS year, CAST(count(*) AS INTEGER) AS attempts,
       min(status) FILTER (WHERE from_last = 1) AS final_status,
       CASE WHEN bool_or(status = 200) THEN 'body'
            WHEN max(attempt) >= 5 OR bool_or(from_last = 1 AND status IS NOT NULL AND status <> 429) THEN 'gave_up'
            ELSE 'stopped' END AS result,
       CAST(coalesce(sum(wait) FILTER (WHERE attempt < last_attempt), 0) AS BIGINT) AS wait_seconds
FROM waits
GROUP BY request_id
