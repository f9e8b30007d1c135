SELECT * EXCLUDE (seq, instant)
FROM priced_terminal_bars ANTI JOIN stored_bars USING (symbol, time)
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, time)
