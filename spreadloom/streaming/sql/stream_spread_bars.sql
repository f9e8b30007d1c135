SELECT symbol, strftime(time, '%Y.%m.%d %H:%M:%S') AS time, open, high, low, close,
       coalesce(tick_volume, tick_count, 0) AS tick_volume,
       nullif(contract * coalesce(spread_tick, high - low), 'NaN') AS spread
FROM (
    SELECT *, date_trunc('minute', time) AS minute
    FROM public_rows
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY time DESC, seq DESC) = 1
)
JOIN instruments USING (symbol)
LEFT JOIN (FROM tick_minutes WHERE feed = 'primary') USING (symbol, minute)
