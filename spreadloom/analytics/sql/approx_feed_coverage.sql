SELECT symbol, coalesce(month_text, 'all') AS tick_month, count(*) AS row_count,
       count(DISTINCT whole_second) FILTER (feed = 'primary') AS primary_seconds,
       count(DISTINCT whole_second) FILTER (feed = 'terminal') AS terminal_seconds,
       count(DISTINCT whole_second) AS either_seconds
FROM (SELECT *, strftime(time, '%Y-%m') AS month_text, date_trunc('second', time) AS whole_second FROM tick_rows)
WHERE feed != 'secondary' AND time IS NOT NULL
GROUP BY symbol, ROLLUP (month_text)
