WITH marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY symbol ORDER BY time, seq) > INTERVAL 120 SECOND AS opens
    FROM (SELECT DISTINCT seq, symbol, time FROM primary_rows WHERE time IS NOT NULL)
)
SELECT symbol, min(time) AS start_time, max(time) AS end_time, count(*) AS ticks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY time, seq) AS session_no FROM marked)
GROUP BY symbol, session_no
