WITH RECURSIVE averages AS (
    SELECT symbol, minute, bar_no, close AS fast, close AS slow, 0::DOUBLE AS signal FROM sound_bars WHERE bar_no = 1
    UNION ALL
    SELECT bar.symbol, bar.minute, bar.bar_no,
           fast + (close - fast) * 2 / 13 AS next_fast,
           slow + (close - slow) * 2 / 27 AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / 10
    FROM averages JOIN sound_bars bar ON bar.symbol = averages.symbol AND bar.bar_no = averages.bar_no + 1
)
SELECT symbol, minute, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal,
       macd - signal AS histogram
FROM averages
