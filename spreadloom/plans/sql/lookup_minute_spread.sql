SELECT minute, symbol, seq, time, open, high, low, close, tick_volume, spread_tick
FROM (SELECT *, date_trunc('minute', time) AS minute FROM terminal_bar_rows)
LEFT JOIN (FROM tick_minutes WHERE feed = 'terminal') USING (symbol, minute)
