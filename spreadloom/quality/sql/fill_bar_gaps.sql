SELECT symbol, minute, open, high, low, close, coalesce(tick_volume, 0) AS tick_volume, false AS filled
FROM sound_bars
UNION ALL
SELECT symbol, unnest(range(minute + INTERVAL 1 MINUTE, next_minute, INTERVAL 1 MINUTE)),
       close, close, close, close, 0, true
FROM (SELECT *, lead(minute) OVER (PARTITION BY symbol ORDER BY minute) AS next_minute FROM sound_bars)
WHERE date_diff('minute', minute, next_minute) - 1 BETWEEN 1 AND 60
