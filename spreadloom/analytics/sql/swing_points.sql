WITH RECURSIVE walk AS (
    SELECT symbol, bar_no, minute, false AS reverses, true AS rising, {'minute': minute, 'close': close} AS extreme,
           extreme AS previous
    FROM sound_bars WHERE bar_no = 1
    UNION ALL
    SELECT bar.symbol, bar.bar_no, bar.minute,
           if(rising, close <= 0.999::DOUBLE * extreme.close, close >= 1.001::DOUBLE * extreme.close) AS turns,
           rising != turns,
           if(turns OR if(rising, close > extreme.close, close < extreme.close),
              {'minute': bar.minute, 'close': close}, extreme),
           extreme
    FROM walk JOIN sound_bars bar ON bar.symbol = walk.symbol AND bar.bar_no = walk.bar_no + 1
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY bar_no) AS swing_no,
       if(rising, 'trough', 'peak') AS kind,
       previous.minute AS minute, previous.close AS close, walk.minute AS confirmed_minute
FROM walk
WHERE reverses
