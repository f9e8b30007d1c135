SELECT bar.symbol, bar.minute, close, seq AS quote_seq, bid, ask, date_diff('millisecond', time, bar_end) AS age_ms
FROM (SELECT *, minute + INTERVAL 1 MINUTE AS bar_end FROM sound_bars) bar
ASOF LEFT JOIN (FROM primary_quotes QUALIFY seq = max(seq) OVER (PARTITION BY symbol, time)) quote
  ON quote.symbol = bar.symbol AND quote.time < bar_end
