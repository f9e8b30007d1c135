WITH wide AS (
    SELECT *, quantile_disc(spread, 0.5) OVER (PARTITION BY symbol, minute::DATE) AS normal
    FROM usable_bars
    QUALIFY normal > 0 AND spread > 2 * normal
)
SELECT symbol, min(minute) AS start_minute, max(minute) AS end_minute, count(*) AS bars, max(spread) AS peak_spread,
       first(minute ORDER BY spread DESC, minute) AS peak_minute
FROM (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY minute)) AS episode FROM wide)
GROUP BY symbol, episode
