SELECT symbol, time,
       CASE WHEN time IS NULL THEN 'null_key' WHEN versions > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
       row_count, versions
FROM (
    SELECT symbol, time, count(*) AS row_count,
           count(DISTINCT (open, high, low, close, tick_volume, spread)) AS versions
    FROM stored_rows
    GROUP BY ALL
)
WHERE time IS NULL OR row_count > 1
