-- needs: judged, flat_daily
-- The daily sun archive: rows of the latest accepted body of each site and payload year.
WITH winners AS (
    SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id
    FROM judged WHERE status = 200 AND reason IS NULL
    GROUP BY site_id, payload_year
)
SELECT * FROM flat_daily WHERE response_id IN (SELECT response_id FROM winners)
