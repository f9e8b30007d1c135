SELECT seq, symbol, contract * spread_tick AS tick_spread, contract * (high - low) AS proxy,
       nullif(coalesce(tick_spread, proxy), 'NaN') AS spread
FROM (SELECT *, date_trunc('minute', time) AS minute FROM terminal_bar_rows)
JOIN instruments USING (symbol)
LEFT JOIN (FROM tick_minutes WHERE feed = 'terminal') USING (symbol, minute)
