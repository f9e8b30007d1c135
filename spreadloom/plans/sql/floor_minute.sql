SELECT seq, time, date_trunc('minute', time) AS minute
FROM primary_rows
WHERE time IS NOT NULL
