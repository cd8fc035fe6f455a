-- needs: daily, seasonal
-- Seasonal totals joined with the site's code, trimmed name and latitude.
SELECT z.site_id, s.site_code, regexp_replace(s.site_name, '^\s+|\s+$', '', 'g') AS site_name,
       s.latitude, z.year, z.GDD, z.precipitation, z.drought_index
FROM seasonal z LEFT JOIN sites s ON s.site_id = z.site_id
