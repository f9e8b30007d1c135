SELECT seq, symbol, strftime(time, '%Y.%m.%d %H:%M:%S') AS time
FROM public_rows
WHERE public_rows.time IS NOT NULL
