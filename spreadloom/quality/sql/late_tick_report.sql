SELECT symbol, time::DATE AS tick_date, count(*) AS ticks, count(*) FILTER (late_ms > 0) AS late_ticks,
       count(*) FILTER (late_ms > 60000) AS over_minute, max(late_ms) AS max_late_ms
FROM (
    SELECT *, date_diff('millisecond', time, max(time) OVER (PARTITION BY symbol ORDER BY seq)) AS late_ms
    FROM (SELECT DISTINCT seq, symbol, time FROM primary_rows WHERE time IS NOT NULL)
)
GROUP BY ALL
