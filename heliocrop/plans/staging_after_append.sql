-- needs: judged, flat_hourly
-- The hourly staging table after appending the accepted rows of the logged bodies.
SELECT * FROM hourly_obs
UNION ALL BY NAME
SELECT f.* EXCLUDE (request_id, response_id, year, position), j.fetched_at AS loaded_at
FROM flat_hourly f JOIN judged j ON j.response_id = f.response_id
