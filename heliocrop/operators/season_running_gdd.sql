-- needs: daily
-- Running GDD per site through each June to November season.
SELECT site_id, date, year, GDD,
       sum(GDD) OVER (PARTITION BY site_id, year ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_GDD
FROM daily WHERE month(date) BETWEEN 6 AND 11
