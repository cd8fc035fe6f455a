-- needs: judged
-- Every rejected status-200 response with the first check it fails.
SELECT response_id, request_id, site_id, year, fetched_at, reason
FROM judged
WHERE status = 200 AND reason IS NOT NULL
