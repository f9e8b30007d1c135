SELECT symbol, minute, open, high, low, close, tick_volume, 'vendor' AS source
FROM sound_bars SEMI JOIN instruments USING (symbol)
UNION ALL
SELECT symbol, minute, first(bid ORDER BY time, seq), max(bid), min(bid), last(bid ORDER BY time, seq),
       count(*), 'ticks'
FROM primary_quotes SEMI JOIN instruments USING (symbol) ANTI JOIN sound_bars USING (symbol, minute)
GROUP BY symbol, minute
