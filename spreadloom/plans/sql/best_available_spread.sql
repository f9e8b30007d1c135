SELECT symbol, minute,
       contract * coalesce(main.spread_tick, fallback.spread_tick, bar_range) AS spread,
       CASE WHEN main.spread_tick IS NOT NULL THEN 'primary'
            WHEN fallback.spread_tick IS NOT NULL THEN 'secondary'
            WHEN bar_range IS NOT NULL THEN 'range'
            ELSE 'none' END AS spread_source
FROM (
    SELECT symbol, date_trunc('minute', time) AS minute, nullif(high - low, 'NaN') AS bar_range
    FROM public_rows
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY time DESC, seq DESC) = 1
)
JOIN instruments USING (symbol)
LEFT JOIN (FROM tick_minutes WHERE feed = 'primary') main USING (symbol, minute)
LEFT JOIN (FROM tick_minutes WHERE feed = 'secondary') fallback USING (symbol, minute)
