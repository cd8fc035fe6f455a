-- needs: daily
-- The ten days with the most precipitation per site, earlier date first on ties.
SELECT site_id, CAST(rank AS INTEGER) AS rank, date, precipitation FROM (
    SELECT site_id, date, precipitation,
           row_number() OVER (PARTITION BY site_id ORDER BY precipitation DESC, date ASC) AS rank
    FROM daily WHERE date IS NOT NULL AND precipitation IS NOT NULL
) WHERE rank <= 10
