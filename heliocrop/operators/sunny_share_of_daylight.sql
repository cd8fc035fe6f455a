-- needs: rolled, sun
-- Per site and day: daily sunshine, daylight duration and their ratio.
SELECT r.site_id, r.date, r.sunshine_duration, s.daylight_duration,
       CASE WHEN s.daylight_duration > 0 AND r.sunshine_duration IS NOT NULL
            THEN r.sunshine_duration / s.daylight_duration END AS sunshine_fraction
FROM rolled r JOIN sun s ON s.site_id = r.site_id AND s.date = r.date
WHERE r.date IS NOT NULL
