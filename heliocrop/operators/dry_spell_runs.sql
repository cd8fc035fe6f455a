-- needs: daily
-- Per site, the longest run of consecutive dates with precipitation exactly 0, earliest on ties.
WITH dry AS (
    SELECT site_id, date,
           date - CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS run
    FROM daily WHERE date IS NOT NULL AND precipitation = 0
), runs AS (
    SELECT site_id, min(date) AS start_date, max(date) AS end_date,
           CAST(max(date) - min(date) + 1 AS INTEGER) AS days
    FROM dry GROUP BY site_id, run
)
SELECT site_id, start_date, end_date, days FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY days DESC, start_date ASC) AS pick
    FROM runs
) WHERE pick = 1
