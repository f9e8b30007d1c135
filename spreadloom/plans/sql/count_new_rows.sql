SELECT symbol, count(*) - count(is_stored) AS new_rows
FROM public_batch LEFT JOIN (SELECT DISTINCT symbol, time, true AS is_stored FROM stored_bars) USING (symbol, time)
GROUP BY symbol
