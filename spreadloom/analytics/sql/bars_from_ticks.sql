SELECT symbol, minute, first(bid ORDER BY time, seq) AS open, max(bid) AS high, min(bid) AS low,
       last(bid ORDER BY time, seq) AS close, count(*) AS tick_volume, contract * avg(ask - bid) AS spread,
       sum((bid + ask) / 2 * amount) / sum(amount) AS vwap
FROM (SELECT *, if(vol > 0 AND isfinite(vol), vol, NULL) AS amount FROM primary_quotes)
JOIN instruments USING (symbol)
GROUP BY symbol, minute, contract
