-- Every logged response with its verdict; reason is null for accepted status-200 bodies.
WITH parsed AS (
    SELECT *,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j,
           trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed
    FROM archive_responses
)
SELECT * EXCLUDE (trimmed),
       CASE WHEN status = 200 THEN
           CASE
               WHEN body IS NULL OR trimmed = '' OR trimmed = 'null'
                    OR (json_type(j) = 'OBJECT' AND len(json_keys(j)) = 0) THEN 'empty'
               WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
               WHEN json_type(j, '$.hourly') IS DISTINCT FROM 'OBJECT'
                    OR json_type(j, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'missing_section'
               WHEN json_type(j, '$.hourly_units') IS DISTINCT FROM 'OBJECT'
                    OR json_type(j, '$.daily_units') IS DISTINCT FROM 'OBJECT' THEN 'missing_units'
               WHEN json_type(j, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
                    OR json_array_length(j, '$.hourly.time') = 0 THEN 'no_rows'
               WHEN (SELECT count(DISTINCT json_array_length(j, '$.hourly."' || k || '"'))
                     FROM unnest(json_keys(j, '$.hourly')) AS t(k)
                     WHERE json_type(j, '$.hourly."' || k || '"') = 'ARRAY') > 1
                    OR (SELECT count(DISTINCT json_array_length(j, '$.daily."' || k || '"'))
                        FROM unnest(json_keys(j, '$.daily')) AS t(k)
                        WHERE json_type(j, '$.daily."' || k || '"') = 'ARRAY') > 1 THEN 'ragged'
           END
       END AS reason,
       split_part(json_extract_string(j, '$.hourly.time[0]'), '-', 1) AS payload_year
FROM parsed
