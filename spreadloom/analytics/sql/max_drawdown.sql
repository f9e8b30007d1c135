WITH troughs AS (
    SELECT symbol, minute AS trough, peak, 1 - close / peak AS depth
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY minute) AS peak FROM sound_bars)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, minute) = 1
)
SELECT symbol, depth AS max_drawdown,
       min(minute) FILTER (depth > 0 AND close = peak) AS peak_minute,
       if(depth > 0, trough, NULL) AS trough_minute,
       min(minute) FILTER (depth > 0 AND minute > trough AND close >= peak) AS recovery_minute
FROM troughs JOIN sound_bars USING (symbol)
GROUP BY symbol, depth, trough
